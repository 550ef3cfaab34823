"""The hand-filled server registry and project configuration.

Servers marked ``ACTIVE`` (case and trailing spaces ignored) are loaded;
the worklist is every configured project of an active server, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmetrics.functions.text import is_blank, text_is, text_key


def active_servers(servers: DataFrame) -> DataFrame:
    """Registry rows whose status is ACTIVE, all columns unchanged."""
    return servers.where(text_is("server_status", "ACTIVE"))


def project_worklist(servers: DataFrame, projects: DataFrame) -> DataFrame:
    """Distinct (server_id, project) configured on an active server.

    Project names compare exactly.
    """
    active_ids = active_servers(servers).select("server_id")
    return (
        projects.select("server_id", "project")
        .join(active_ids, "server_id", "left_semi")
        .dropDuplicates(["server_id", "project"])
    )


def invalid_servers(servers: DataFrame) -> DataFrame:
    """Active servers whose entry lacks what loading or reporting needs.

    Reasons (sorted): no_customer, no_token_env, no_url, no_username, for a
    NULL or whitespace-only value.
    """
    checks = [
        ("customer", "no_customer"),
        ("url", "no_url"),
        ("username", "no_username"),
        ("token_env", "no_token_env"),
    ]
    reasons = F.array_sort(F.array_compact(F.array(*[
        F.when(is_blank(c), F.lit(code)) for c, code in checks
    ])))
    return (
        active_servers(servers)
        .select("server_id", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def customer_spellings(servers: DataFrame) -> DataFrame:
    """Customers spelled more than one way (case or trailing spaces)."""
    return (
        servers.where(F.col("customer").isNotNull())
        .groupBy(text_key("customer").alias("customer_key"))
        .agg(
            F.array_sort(F.collect_set("customer")).alias("spellings"),
            F.count(F.lit(1)).alias("servers"),
        )
        .where(F.size("spellings") > 1)
    )


ACTIVE_SERVERS_SQL = """
SELECT * FROM tracker_servers WHERE lower(rtrim(server_status)) = 'active'
"""

INVALID_SERVERS_SQL = """
SELECT server_id, reasons FROM (
  SELECT server_id, list_sort(list_filter([
    CASE WHEN customer IS NULL OR trim(customer, ' \t\n\r') = '' THEN 'no_customer' END,
    CASE WHEN url IS NULL OR trim(url, ' \t\n\r') = '' THEN 'no_url' END,
    CASE WHEN username IS NULL OR trim(username, ' \t\n\r') = '' THEN 'no_username' END,
    CASE WHEN token_env IS NULL OR trim(token_env, ' \t\n\r') = '' THEN 'no_token_env' END],
    lambda v: v IS NOT NULL)) AS reasons
  FROM tracker_servers WHERE lower(rtrim(server_status)) = 'active')
WHERE len(reasons) > 0
"""

CUSTOMER_SPELLINGS_SQL = """
SELECT lower(rtrim(customer)) AS customer_key, list_sort(list_distinct(list(customer))) AS spellings,
       count(*) AS servers
FROM tracker_servers WHERE customer IS NOT NULL
GROUP BY lower(rtrim(customer)) HAVING count(DISTINCT customer) > 1
"""
