SELECT id,
       coalesce(circ_modifier IN ('DVD', 'Bluray', 'DVD Box Set'), false) AS video,
       coalesce(circ_modifier = 'Audiobook CD', false) AS audiobook,
       coalesce(NOT contains(circ_modifier, 'DVD'), false) AS non_dvd
FROM copies
