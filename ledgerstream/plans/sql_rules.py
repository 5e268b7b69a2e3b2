"""The feed rules restated in DuckDB SQL, for checking the Spark jobs.

These fragments are the building blocks of the ``*_SQL`` constants next to
the jobs.  They state the rules directly (split, trim, anchored patterns,
guarded casts) over the stored tables registered as views under their
names; they share no code with the Spark expressions.
"""

# Lines of the transfer topic: split at line feeds, trailing empty pieces
# dropped, a payload of only line feeds has none.
TRANSFER_LINES = r"""
transfer_lines AS (
  SELECT message_id,
         CAST(generate_subscripts(lines, 1) - 1 AS INTEGER) AS line_no,
         unnest(lines) AS message
  FROM (SELECT message_id,
               CASE WHEN regexp_full_match(payload, '\n+') THEN []::VARCHAR[]
                    ELSE string_split(rtrim(payload, chr(10)), chr(10)) END AS lines
        FROM transfer_messages)
)"""

# Fields of a line: trailing commas dropped, then a plain comma split.
def parsed_transfers(source: str, name: str = "parsed_transfers") -> str:
    """CTE ``name`` parsing the ``message`` column of ``source``."""
    return rf"""
{name} AS (
  SELECT *,
         CASE WHEN NOT w THEN 'too_few_fields'
              WHEN amount IS NULL THEN 'bad_amount' END AS error
  FROM (
    SELECT s.*,
           CASE WHEN w THEN f[1] END AS "timestamp",
           CASE WHEN w THEN f[2] END AS ipaddr,
           CASE WHEN w THEN f[3] END AS action,
           CASE WHEN w THEN f[4] END AS srcacct,
           CASE WHEN w THEN f[5] END AS destacct,
           CASE WHEN w AND regexp_full_match(f[6],
                  '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(f[6] AS DECIMAL(38,9)) END AS amount,
           CASE WHEN w THEN f[7] END AS customername
    FROM (SELECT *, COALESCE(len(f) >= 7, false) AS w
          FROM (SELECT *, string_split(rtrim(message, ','), ',') AS f FROM {source})) s
  )
)"""


def parsed_accounts(source: str, name: str = "parsed_accounts") -> str:
    """CTE ``name`` parsing account lines in the ``message`` column."""
    return rf"""
{name} AS (
  SELECT s.*,
         CASE WHEN w THEN f[1] END AS id,
         CASE WHEN w THEN f[2] END AS ipaddress,
         CASE WHEN w THEN f[3] END AS action,
         CASE WHEN w THEN f[4] END AS accountnumber,
         CASE WHEN w AND regexp_full_match(f[5], '[+-]?[0-9]+')
              THEN TRY_CAST(f[5] AS INTEGER) END AS actionid,
         CASE WHEN w THEN f[6] END AS name,
         CASE WHEN w THEN f[7] END AS actionby,
         CASE WHEN NOT w THEN 'too_few_fields' END AS error,
         CASE WHEN w AND NOT COALESCE(regexp_full_match(f[5], '[+-]?[0-9]+')
                                      AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL, false)
              THEN 'bad_action_id' END AS warning
  FROM (SELECT *, COALESCE(len(f) >= 7, false) AS w
        FROM (SELECT *, string_split(rtrim(message, ','), ',') AS f FROM {source})) s
)"""


# Event time of a transfer message from its exact 'timestamp' attribute.
MESSAGE_EVENT_TIME = r"""
message_times AS (
  SELECT message_id, publish_time, payload,
         CASE WHEN regexp_full_match(v, '[0-9]{1,15}')
                THEN make_timestamp(CAST(v AS BIGINT) * 1000)
              WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
                THEN date_trunc('millisecond',
                       timezone('UTC', TRY_CAST(regexp_replace(v, '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)))
         END AS event_time
  FROM (SELECT message_id, timezone('UTC', publish_time) AS publish_time, payload,
               list_last(list_transform(list_filter(attributes, lambda a: a.key = 'timestamp'),
                                        lambda a: a.value)) AS v
        FROM transfer_messages)
)"""

# Field 0 read as a UTC instant, NULL unless 20 digits of a valid time.
def field0_time(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9]{{20}}') "
            f"THEN try_strptime({column}, '%Y%m%d%H%M%S%f') END")


def ascii_norm(column: str) -> str:
    """Trim ASCII spaces, upper-case ASCII letters only."""
    return (f"translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz', "
            f"'ABCDEFGHIJKLMNOPQRSTUVWXYZ')")
