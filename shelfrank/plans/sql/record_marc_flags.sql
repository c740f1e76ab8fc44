SELECT id,
       NOT regexp_matches(marc, '(?s)<leader>.{7}[bs]') AS non_serial,
       regexp_matches(marc, '(?s)<controlfield tag=.008.>.{7}(2015|2016)') AS in_years
FROM record_entry
