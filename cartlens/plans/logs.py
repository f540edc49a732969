"""Jobs over raw purchase lines as received from the event stream.

A line is ``product_name,product_category,product_price,tstmp,client_ip``.
The functions here take a DataFrame with at least ``log_offset`` and
``line`` (and ``received_at`` / ``agent`` where needed); they work the same
on a batch table and on a streaming DataFrame unless noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses as A
from ..functions import lines as L
from ..operators.relational import sum_runs as _sum_runs
from ..operators.relational import with_computed_once


FIELDS = "__fields"


def with_fields(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the split fields of each line as an array column of its own.

    The split comes out of a one-element ``explode`` (a generator), so the
    optimizer can neither fold it into later expressions nor copy later
    filters below it: every line is split exactly once, however many fields
    and checks read the result.
    """
    return with_computed_once(log, FIELDS, L.split_fields(line_col))


def parse_purchase_lines(log: DataFrame) -> DataFrame:
    """Each line split into the five typed purchase fields; nothing dropped."""
    return with_fields(log).select("log_offset", *L.typed_fields(FIELDS))


def reject_reason(line: F.Column | str = "line", fields: F.Column | str | None = None,
                  event_time: F.Column | None = None) -> F.Column:
    """First reason a strict load rejects a line, or null for a good line.

    Checks in order: ``empty``, ``short``, ``long``, ``price``, ``time``,
    ``address``.  ``fields`` is the split of the line when already computed.
    ``event_time`` is the time a line must have, by default any real time in it.
    """
    line = F.col(line) if isinstance(line, str) else line
    fields = L.split_fields(line) if fields is None else (F.col(fields) if isinstance(fields, str) else fields)
    count = F.size(fields)
    price = L.field(fields, 2)
    ip = L.field(fields, 4)
    return (F.when(F.btrim(line, F.lit(" \t\n\r\f\u000b")) == "", "empty")
            .when(count < 5, "short")
            .when(count > 5, "long")
            .when(L.parse_price(price).isNull(), "price")
            .when((L.first_real_local_time(line) if event_time is None else event_time).isNull(), "time")
            .when(~F.coalesce(A.is_valid_address(ip), F.lit(False)), "address"))


def checked_lines(log: DataFrame) -> DataFrame:
    """Every line with its reject ``reason`` (null when good), the five typed
    fields and its event date, from a single split of the line.

    The first written time is the event time; a line where that is no real time has none."""
    split = with_fields(log)
    event_time = L.local_event_time("line")
    return split.select(*log.columns, reject_reason("line", FIELDS, event_time).alias("reason"),
                        *L.typed_fields(FIELDS), F.to_date(event_time).alias("purchase_date"))


def quarantine_bad_lines(log: DataFrame) -> DataFrame:
    """Every line a strict load rejects, with its first failing check."""
    return (with_fields(log).select("log_offset", "line", reject_reason("line", FIELDS).alias("reason"))
            .where(F.col("reason").isNotNull()))


def good_purchase_lines(log: DataFrame) -> DataFrame:
    """Typed purchases of the lines that pass every check, with their event date."""
    return (checked_lines(log).where(F.col("reason").isNull())
            .select("log_offset", "product_name", "product_category", "product_price", "tstmp", "client_ip",
                    "purchase_date"))


def stamp_event_time(log: DataFrame) -> DataFrame:
    """Event time and date as written in each line, zone offset ignored."""
    event_time = L.local_event_time("line")
    return log.select("log_offset", event_time.alias("event_time"), F.to_date(event_time).alias("purchase_date"))


def dedupe_redelivered_lines(log: DataFrame) -> DataFrame:
    """One row per distinct line text: its first arrival (smallest offset).

    Only the unique offsets are reduced, map-side first, so an often-repeated
    line (such as the empty line) is one row per task; they then pick whole rows.
    """
    first = log.groupBy("line").agg(F.min("log_offset").alias("log_offset")).select("log_offset")
    return log.select("log_offset", "received_at", "agent", "line").join(first, "log_offset", "left_semi")


def late_arrivals(log: DataFrame, late_seconds: int = 86_400) -> DataFrame:
    """Per event date: lines, lines arriving more than ``late_seconds`` late, worst delay.

    The event instant is the first written time followed by an offset, read
    in that offset; lines without one are left out.
    """
    written = with_computed_once(log, "__written", L.zoned_time_text("line"))
    instant = L.instant_of_zoned_text("__written")
    delay = (F.unix_micros("received_at") - F.unix_micros(instant)) / F.lit(1_000_000.0)
    timed = written.select(F.when(instant.isNotNull(), F.to_date(F.substring("__written", 1, 10)))
                           .alias("purchase_date"), delay.alias("delay"))
    return (timed.where(F.col("purchase_date").isNotNull()).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("delay") > late_seconds).alias("late_lines"),
        F.max("delay").alias("max_delay_seconds")))


def category_runs(log: DataFrame) -> DataFrame:
    """Per buyer address, each run of consecutive lines in the same category.

    Lines are taken in ``log_offset`` order within each address; lines with
    no address are left out.
    """
    fields = F.col(FIELDS)
    parsed = with_fields(log).select("log_offset", L.field(fields, 1).alias("product_category"),
                                     L.parse_price(L.field(fields, 2)).alias("product_price"),
                                     L.field(fields, 4).alias("client_ip")).where(F.col("client_ip").isNotNull())
    runs = _sum_runs(parsed, "client_ip", "log_offset", "product_category", "product_price")
    return runs.select("client_ip", F.col("run_start").cast("long"), "product_category",
                       F.col("rows").alias("lines"), F.col("total").alias("total_price"))


def arrival_hour(received_at: F.Column | str = "received_at") -> F.Column:
    """Arrival time truncated to the hour in UTC, whatever the session zone."""
    col = F.col(received_at) if isinstance(received_at, str) else received_at
    seconds = F.unix_seconds(col)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def is_malformed(line: F.Column | str = "line") -> F.Column:
    """A line with other than five fields, or an empty one."""
    line = F.col(line) if isinstance(line, str) else line
    return (line == "") | (L.field_count(line) != 5)


def agent_throughput(log: DataFrame) -> DataFrame:
    """Lines and malformed lines per forwarding agent and arrival hour."""
    return (log.groupBy("agent", arrival_hour().alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_malformed()).alias("malformed")))


def hourly_event_counts(log: DataFrame) -> DataFrame:
    """Lines and spend per whole clock hour of written event time."""
    timed = with_fields(log).select(F.window(L.local_event_time("line"), "1 hour").start.alias("window_start"),
                                    L.parse_price(L.field(F.col(FIELDS), 2)).alias("price"))
    return (timed.where(F.col("window_start").isNotNull()).groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("money")))


def line_category_counts(log: DataFrame) -> DataFrame:
    """Lines per category (second field), every line counted."""
    category = L.field(L.split_fields("line"), 1)
    return log.groupBy(category.alias("product_category")).agg(F.count(F.lit(1)).alias("products_sold"))


def line_product_counts(log: DataFrame) -> DataFrame:
    """Lines per (category, product) = (second, first field)."""
    fields = F.col(FIELDS)
    return (with_fields(log).groupBy(L.field(fields, 1).alias("product_category"),
                                     L.field(fields, 0).alias("product_name"))
            .agg(F.count(F.lit(1)).alias("products_sold")))


def line_purchases(log: DataFrame) -> DataFrame:
    """Price and address of every line, for located reports over the stream."""
    fields = F.col(FIELDS)
    return with_fields(log).select(L.parse_price(L.field(fields, 2)).alias("product_price"),
                                   L.field(fields, 4).alias("client_ip"))


# Reference SQL (DuckDB) for line jobs whose fields need no quote handling
# beyond what DuckDB's regular expressions give.
DEDUPE_REDELIVERED_LINES_SQL = """
SELECT log_offset, received_at, agent, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY log_offset) AS rn FROM purchase_log) t
WHERE rn = 1
"""

AGENT_THROUGHPUT_SQL = """
WITH t AS (SELECT agent, received_at, line, regexp_replace(line, '"[^"]*"', '', 'g') AS bare
           FROM purchase_log)
SELECT agent, to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE line = '' OR length(bare) - length(replace(bare, ',', '')) <> 4) AS malformed
FROM t GROUP BY ALL
"""

# The raw-line queries below strip quoted segments before splitting at
# commas ('bare'), which is exact for lines whose quoted fields are
# product names, as in the project's data.
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_OCTET = r"(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_ADDRESS = rf"{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}"

LINE_FIELDS_CTE = rf"""
WITH bare AS (SELECT *, regexp_replace(line, '"[^"]*"', 'Q', 'g') AS b FROM purchase_log),
fields AS (
  SELECT *, length(b) - length(replace(b, ',', '')) + 1 AS n,
         NULLIF(CASE WHEN line LIKE '"%' THEN regexp_extract(line, '^"([^"]*)"', 1)
                     ELSE split_part(line, ',', 1) END, '') AS product_name,
         NULLIF(split_part(b, ',', 2), '') AS product_category,
         NULLIF(split_part(b, ',', 3), '') AS price_text,
         NULLIF(split_part(b, ',', 5), '') AS client_ip,
         try_cast(replace(regexp_extract(line, '{_TIME}'), 'T', ' ') AS TIMESTAMP) AS event_time
  FROM bare),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(price_text, '{_DECIMAL}') THEN CAST(price_text AS DOUBLE) END
              AS product_price
  FROM fields)
"""

STAMP_EVENT_TIME_SQL = rf"""
SELECT log_offset, try_cast(replace(regexp_extract(line, '{_TIME}'), 'T', ' ') AS TIMESTAMP) AS event_time,
       CAST(try_cast(replace(regexp_extract(line, '{_TIME}'), 'T', ' ') AS TIMESTAMP) AS DATE) AS purchase_date
FROM purchase_log
"""

QUARANTINE_BAD_LINES_SQL = LINE_FIELDS_CTE + rf"""
SELECT log_offset, line, reason FROM (
  SELECT log_offset, line,
         CASE WHEN regexp_full_match(line, '\s*') THEN 'empty'
              WHEN n < 5 THEN 'short' WHEN n > 5 THEN 'long'
              WHEN product_price IS NULL THEN 'price'
              WHEN event_time IS NULL THEN 'time'
              WHEN client_ip IS NULL OR NOT regexp_full_match(client_ip, '{_ADDRESS}') THEN 'address' END AS reason
  FROM typed) t
WHERE reason IS NOT NULL
"""

HOURLY_EVENT_COUNTS_SQL = LINE_FIELDS_CTE + """
SELECT date_trunc('hour', event_time) AS window_start, count(*) AS lines, sum(product_price) AS money
FROM typed WHERE event_time IS NOT NULL GROUP BY 1
"""

STREAMING_CATEGORY_COUNTS_SQL = LINE_FIELDS_CTE + """
SELECT product_category, count(*) AS products_sold FROM typed GROUP BY product_category
"""

STREAMING_TOP_PRODUCTS_PER_CATEGORY_SQL = LINE_FIELDS_CTE + """
SELECT product_category, product_name, products_sold FROM (
  SELECT *, row_number() OVER (PARTITION BY product_category
                               ORDER BY products_sold DESC, product_name ASC NULLS FIRST) AS rn
  FROM (SELECT product_category, product_name, count(*) AS products_sold
        FROM typed GROUP BY product_category, product_name) c) r
WHERE rn <= 10
"""

LATE_ARRIVALS_SQL = r"""
WITH z AS (SELECT received_at,
                  regexp_extract(line, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})')
                    AS written
           FROM purchase_log),
i AS (SELECT *, try_strptime(replace(written, 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S.%g%z') AS instant FROM z
      WHERE written <> '')
SELECT CAST(substr(written, 1, 10) AS DATE) AS purchase_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch(received_at) - epoch(instant) > 86400) AS late_lines,
       max(epoch(received_at) - epoch(instant)) AS max_delay_seconds
FROM i WHERE instant IS NOT NULL GROUP BY 1
"""

PARSE_PURCHASE_LINES_SQL = LINE_FIELDS_CTE + """
SELECT log_offset, product_name, product_category, product_price,
       NULLIF(split_part(b, ',', 4), '') AS tstmp, client_ip
FROM typed
"""

LOAD_PURCHASE_LOG_SQL = LINE_FIELDS_CTE + rf"""
SELECT log_offset, product_name, product_category, product_price,
       NULLIF(split_part(b, ',', 4), '') AS tstmp, client_ip, CAST(event_time AS DATE) AS purchase_date
FROM typed
WHERE NOT regexp_full_match(line, '\s*') AND n = 5 AND product_price IS NOT NULL AND event_time IS NOT NULL
  AND client_ip IS NOT NULL AND regexp_full_match(client_ip, '{_ADDRESS}')
"""

SUM_RUNS_SQL = LINE_FIELDS_CTE + """
, ordered AS (SELECT log_offset, client_ip, product_category, product_price,
                     lag(product_category) OVER (PARTITION BY client_ip ORDER BY log_offset) AS prev_category,
                     row_number() OVER (PARTITION BY client_ip ORDER BY log_offset) AS rn
              FROM typed WHERE client_ip IS NOT NULL),
flagged AS (SELECT *, CASE WHEN rn = 1 OR prev_category IS DISTINCT FROM product_category THEN 1 ELSE 0 END AS fresh
            FROM ordered),
runs AS (SELECT *, sum(fresh) OVER (PARTITION BY client_ip ORDER BY log_offset ROWS UNBOUNDED PRECEDING) AS k
         FROM flagged)
SELECT client_ip, min(log_offset) AS run_start, any_value(product_category) AS product_category,
       count(*) AS lines, sum(product_price) AS total_price
FROM runs GROUP BY client_ip, k
"""

INGEST_PURCHASE_STREAM_SQL = rf"""
SELECT CAST(try_cast(replace(regexp_extract(line, '{_TIME}'), 'T', ' ') AS TIMESTAMP) AS DATE) AS purchase_date, line
FROM purchase_log
"""
