SELECT claim_line_id, CAST(pos AS INTEGER) AS position, visit_id,
  CAST(CASE WHEN cents IS NULL THEN NULL
            WHEN pos < ((cents % n) + n) % n THEN (cents - ((cents % n) + n) % n) // n + 1
            ELSE (cents - ((cents % n) + n) % n) // n END AS DECIMAL(20,0)) / 100 AS amount_raw,
  source_file
FROM (
  SELECT claim_line_id, source_file, cents, len(ids) AS n,
         generate_subscripts(ids, 1) - 1 AS pos, unnest(ids) AS visit_id
  FROM (
    SELECT claim_line_id, source_file,
      CASE WHEN len(found) = 0 OR truncated THEN [NULL::BIGINT] ELSE found END AS ids,
      CAST(round(CASE WHEN regexp_matches(kept, '^-?(\d+\.?\d*|\.\d+)$')
                      THEN TRY_CAST(kept AS DECIMAL(38,18)) END, 2) * 100 AS BIGINT) AS cents
    FROM (
      SELECT claim_line_id, source_file,
        regexp_replace(charge_amount, '[^0-9.\-]', '', 'g') AS kept,
        CASE WHEN regexp_matches(description, '(?is)\bVisit IDs\b\s*:\s*\[(.*?)\]')
               THEN list_transform(regexp_extract_all(regexp_extract(description, '(?is)\bVisit IDs\b\s*:\s*\[(.*?)\]', 1), '\b\d{6,}\b'), lambda x: TRY_CAST(x AS BIGINT))
             WHEN COALESCE(regexp_extract(description, '(?i)\bVisit ID\b\s*:\s*(\d{6,})', 1), '') <> ''
               THEN [TRY_CAST(regexp_extract(description, '(?i)\bVisit ID\b\s*:\s*(\d{6,})', 1) AS BIGINT)]
             ELSE []::BIGINT[] END AS found,
        COALESCE(regexp_matches(description, '(?is)\bVisit IDs\b\s*:\s*\[(.*?)\]'), false)
          AND contains(regexp_extract(description, '(?is)\bVisit IDs\b\s*:\s*\[(.*?)\]', 1), '...') AS truncated
      FROM dva_claim_lines)))
