-- Each staged status row as given and, beside it, its times and flags as read.
SELECT *,
       if(regexp_full_match(COLUMNS('_at$'),
              '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'),
          try_cast(COLUMNS('_at$') AS TIMESTAMPTZ), NULL) AS 'read_\0',
       if(lower(COLUMNS('^is_')) IN ('1', '0', 'true', 'false'),
          lower(COLUMNS('^is_')) IN ('1', 'true'), NULL) AS 'read_\0'
FROM staged_status
