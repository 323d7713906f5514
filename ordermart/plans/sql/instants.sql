-- Every readable time text in Bronze, with its instant in UTC.
SELECT text,
       try_cast(part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
                || coalesce(nullif(part.seconds, ''), ':00')
                AS TIMESTAMP)
       - to_minutes(if(part.sign = '-', -1, 1)
                    * (60 * coalesce(try_cast(part.hours AS INT), 0)
                       + coalesce(try_cast(part.minutes AS INT), 0))) AS instant
FROM (
    SELECT text,
           regexp_extract(
               text,
               '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(?:Z|([+-])(\d\d):?(\d\d)?)?)?$',
               ['day', 'clock', 'seconds', 'sign', 'hours', 'minutes']) AS part
    FROM (SELECT event_ts AS text FROM bronze_rows UNION SELECT ingested_at FROM bronze_rows)
)
WHERE part.day <> ''
