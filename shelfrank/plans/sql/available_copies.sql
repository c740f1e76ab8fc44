SELECT c.id, c.call_number, c.circ_lib, c.location, c.circ_modifier, CAST(c.create_date AS DATE) AS day
FROM copies c
JOIN copy_location loc ON loc.id = c.location
WHERE c.id <> -1 AND c.opac_visible AND c.holdable AND c.circulate
  AND loc.opac_visible AND loc.holdable AND loc.circulate
