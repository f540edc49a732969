"""SQL surface: the address functions in spark.sql with signed 32-bit results."""

from __future__ import annotations

from cartlens import sql
from cartlens.jobs import geo as jobs
from tests.helpers import assert_matches_sql


def test_functions(spark):
    sql.register_functions(spark)
    row = spark.sql("""
        SELECT get_ip('255.255.255.255/8') a, get_ip('128.0.0.0/32') b, get_ip('127.0.0.1') c,
               get_network_size('10.0.0.0/24') d, mask_ip('255.0.0.0/8', 16) e, mask_ip('162.167.191.255', 12) f,
               mask_ip('255.255.255.255', 0) g, get_ip('10.300.7.0/12') h, get_ip(NULL) i,
               get_network_size('10.0.0.0/33') j""").first()
    assert tuple(row) == (-1, -2147483648, 2130706433, 24, -16777216, -1566572544, 0, None, None, None)


def test_reports_in_sql(spark, sf0001):
    tables = {t: spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("purchases", "network_blocks", "locations")}
    sql.register_sql_surface(spark, tables)
    counted = spark.sql("SELECT count(*) FROM purchases p JOIN network_blocks b "
                        "ON mask_ip(p.client_ip, get_network_size(b.network)) = get_ip(b.network) "
                        "WHERE get_ip(b.network) = mask_ip(b.network, get_network_size(b.network))").first()[0]
    assert counted == jobs.cidr_join(spark, sf0001).count()


def test_block_functions_match_reference_sql(spark, sf001):
    assert_matches_sql(jobs.sql_address_functions(spark, sf001), sf001, sql.SQL_ADDRESS_FUNCTIONS_SQL)
