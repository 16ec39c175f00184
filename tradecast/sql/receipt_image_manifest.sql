WITH m AS (
  SELECT receipt_id, byte_size,
         CASE WHEN starts_with(hex(head), 'FFD8FF') THEN 'image/jpeg'
              WHEN starts_with(hex(head), '89504E470D0A1A0A') THEN 'image/png'
              WHEN substr(hex(head), 1, 8) = '52494646' AND substr(hex(head), 17, 8) = '57454250' THEN 'image/webp'
         END AS mime
  FROM receipt_scans),
r AS (
  SELECT *, CASE WHEN byte_size = 0 THEN 'empty' WHEN byte_size > 8388608 THEN 'too_large'
                 WHEN mime IS NULL THEN 'bad_type' END AS reason
  FROM m)
SELECT receipt_id, mime, reason IS NULL AS accepted, reason FROM r
