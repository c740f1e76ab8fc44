SELECT id, owning_lib,
       coalesce(opac_visible AND holdable AND circulate, false) AS "full",
       coalesce(opac_visible, false) AS visible,
       coalesce(name IN ('Magazines', 'MAGAZINES', 'PERIODICALS', 'Periodicals', 'ADULT MAGAZINES',
                         'Stacks', 'Storage', 'CHILDREN''S MAGAZINES', 'ADULTOS ESPANOL REVISTAS'), false) AS excl_all,
       coalesce(name IN ('Magazines', 'MAGAZINES', 'PERIODICALS', 'ADULT MAGAZINES', 'Stacks', 'Storage',
                         'CHILDREN''S MAGAZINES', 'ADULTOS ESPANOL REVISTAS', 'Adult Magazines',
                         'Young Adult Magazines'), false) AS excl_system,
       coalesce(contains(name, 'YA') OR contains(name, 'Young Adult') OR contains(name, 'YOUNG ADULT'), false) AS young_adult,
       coalesce((contains(name, 'Children') OR contains(name, 'CHILDREN') OR contains(name, 'JUV')
                 OR contains(name, 'JUVENILE') OR contains(name, 'Juvenile') OR contains(name, 'YOUTH')
                 OR contains(name, 'Youth'))
                AND name NOT IN ('Juvenile Magazines', 'CHILDREN''S MAGAZINES', 'MAGAZINES', 'Magazines'), false) AS kids,
       coalesce(contains(lower(name), 'large print'), false) AS large_print,
       coalesce(contains(name, 'Magazines') OR contains(name, 'MAGAZINES') OR contains(name, 'PERIODICALS')
                OR contains(name, 'ADULT MAGAZINES') OR contains(name, 'CHILDREN''S MAGAZINES')
                OR contains(name, 'ADULTOS ESPANOL REVISTAS'), false) AS magazine,
       coalesce(contains(name, 'DVD') OR contains(name, 'Video'), false) AS video
FROM copy_location
