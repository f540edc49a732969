"""SQL surface: the address functions and the tables, for users of ``spark.sql``.

The functions are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN``),
so the optimizer inlines their bodies and no Python runs per row.  They
return the signed 32-bit results SQL users of the project expect:
``255.255.255.255`` is -1 and ``128.0.0.0`` is -2147483648.

* ``get_ip(s)``: value of the address ``a.b.c.d`` (or of the base of
  ``a.b.c.d/n``), null when malformed;
* ``get_network_size(s)``: ``n`` of ``a.b.c.d/n``, null when malformed;
* ``mask_ip(s, n)``: the address with its low ``32 - n`` bits cleared.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from .functions import addresses as A


def _sql_literal(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


_ADDR = "substring_index(s, '/', 1)"
_VALUE = (f"(CAST(split_part({_ADDR}, '.', 1) AS BIGINT) * 16777216"
          f" + CAST(split_part({_ADDR}, '.', 2) AS BIGINT) * 65536"
          f" + CAST(split_part({_ADDR}, '.', 3) AS BIGINT) * 256"
          f" + CAST(split_part({_ADDR}, '.', 4) AS BIGINT))")
_VALID = f"({_ADDR} RLIKE {_sql_literal(A.ADDRESS_PATTERN)} AND (s NOT LIKE '%/%' OR s RLIKE {_sql_literal(A.CIDR_PATTERN)}))"


def _signed(expr: str) -> str:
    """Two's-complement int of an unsigned 32-bit value, without overflow."""
    return f"CAST(shiftright(shiftleft({expr}, 32), 32) AS INT)"


FUNCTIONS = {
    "get_ip": f"""CREATE OR REPLACE TEMPORARY FUNCTION get_ip(s STRING) RETURNS INT
        RETURN CASE WHEN {_VALID} THEN {_signed(_VALUE)} END""",
    "get_network_size": f"""CREATE OR REPLACE TEMPORARY FUNCTION get_network_size(s STRING) RETURNS INT
        RETURN CASE WHEN s RLIKE {_sql_literal(A.CIDR_PATTERN)}
                    THEN CAST(substring_index(s, '/', -1) AS INT) END""",
    "mask_ip": f"""CREATE OR REPLACE TEMPORARY FUNCTION mask_ip(s STRING, n INT) RETURNS INT
        RETURN CASE WHEN {_VALID} AND n BETWEEN 0 AND 32
                    THEN {_signed(f"({_VALUE} - pmod({_VALUE}, CAST(pow(2, 32 - n) AS BIGINT)))")} END""",
}


def register_functions(spark: SparkSession) -> None:
    """Register ``get_ip``, ``get_network_size`` and ``mask_ip`` for this session."""
    for statement in FUNCTIONS.values():
        spark.sql(statement)


def register_sql_surface(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register the address functions and expose each DataFrame as a temp view."""
    register_functions(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


BLOCK_FUNCTIONS_QUERY = """
SELECT network, get_ip(network) AS get_ip, get_network_size(network) AS get_network_size,
       mask_ip(network, 16) AS mask_ip16
FROM (SELECT DISTINCT network FROM network_blocks)
"""

# Reference SQL (DuckDB) for the block functions query.
SQL_ADDRESS_FUNCTIONS_SQL = """
WITH b AS (SELECT DISTINCT network,
                  CAST(split_part(network, '.', 1) AS BIGINT) * 16777216
                  + CAST(split_part(network, '.', 2) AS BIGINT) * 65536
                  + CAST(split_part(network, '.', 3) AS BIGINT) * 256
                  + CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) AS v,
                  CAST(split_part(network, '/', 2) AS INTEGER) AS n
           FROM network_blocks)
SELECT network, CAST(CASE WHEN v >= 2147483648 THEN v - 4294967296 ELSE v END AS INTEGER) AS get_ip,
       n AS get_network_size,
       CAST(CASE WHEN (v // 65536) * 65536 >= 2147483648 THEN (v // 65536) * 65536 - 4294967296
                 ELSE (v // 65536) * 65536 END AS INTEGER) AS mask_ip16
FROM b
"""
