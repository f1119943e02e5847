SELECT membership_key,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END AS latitude,
  CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END AS longitude
FROM (SELECT membership_key,
        CASE WHEN regexp_matches(regexp_replace(la, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
             THEN TRY_CAST(regexp_replace(la, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lat,
        CASE WHEN regexp_matches(regexp_replace(lo, '^\s+|\s+$', '', 'g'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
             THEN TRY_CAST(regexp_replace(lo, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS lon
      FROM (SELECT membership_key,
              CASE WHEN json_valid(payload) THEN json_extract(payload, '$.profile.lonlat.latitude') END AS la_j,
              CASE WHEN json_valid(payload) THEN json_extract(payload, '$.profile.lonlat.longitude') END AS lo_j,
              CASE WHEN json_type(la_j) = 'VARCHAR' THEN json_extract_string(la_j, '$')
                   WHEN json_type(la_j) IN ('NULL') THEN NULL ELSE CAST(la_j AS VARCHAR) END AS la,
              CASE WHEN json_type(lo_j) = 'VARCHAR' THEN json_extract_string(lo_j, '$')
                   WHEN json_type(lo_j) IN ('NULL') THEN NULL ELSE CAST(lo_j AS VARCHAR) END AS lo
            FROM (SELECT NULLIF(regexp_replace(membership_id, '^\s+|\s+$', '', 'g'), '') AS membership_key,
                    arg_max(payload, fetched_at) AS payload
                  FROM member_profiles
                  WHERE NULLIF(regexp_replace(membership_id, '^\s+|\s+$', '', 'g'), '') IS NOT NULL
                  GROUP BY 1)))
