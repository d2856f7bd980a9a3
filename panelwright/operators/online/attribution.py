"""Attribute raw URLs and app codes to media products using the catalog's collection rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.urls import url_host, url_path
from panelwright.operators.bounds import broadcast_if_small


def attribute_contacts(contacts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per contact with its ``host``, best matching product and number of ``candidates``.

    Within its date range, a rule matches by app code, or by host (including subdomains) and path pattern.
    The lowest priority value wins. Each contact is exploded into join keys for its app code and host
    suffixes, so this is an equi-join and path patterns are only evaluated against URLs of the same site.
    """
    rules = catalog.where("kind = 'product'").select(
        F.col("object_id").alias("product_id"), F.inline("rules")
    )
    # Spark's regex functions raise on an invalid pattern, so validate each one by compiling it up front.
    valid_pattern = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), "path_pattern"
    )
    keyed_rules = rules.select(
        "product_id",
        "priority",
        "date_from",
        "date_to",
        F.col("path_pattern").isNull().alias("any_path"),
        valid_pattern.alias("pattern"),
        F.explode(
            F.array(
                F.concat(F.lit("app "), "app_code"), F.concat(F.lit("host "), "host")
            )
        ).alias("rule_key"),
    )

    max_host_labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).scalar()
    host_keys = F.expr(
        "transform(sequence(1, least(size(labels), coalesce(most_labels, 1))), "
        "n -> 'host ' || array_join(slice(labels, -n, n), '.'))"
    )
    keyed_contacts = (
        contacts.withColumns(
            {"host": url_host(F.col("url")), "most_labels": max_host_labels}
        )
        .withColumn("labels", F.split("host", r"\."))
        .select(
            "contact_id",
            "host",
            url_path(F.col("url")).alias("path"),
            F.col("ts").cast("date").alias("day"),
            F.explode(
                F.array_append(host_keys, F.concat(F.lit("app "), "app_code"))
            ).alias("key"),
        )
    )
    join_condition = F.expr(
        "key = rule_key AND day BETWEEN coalesce(date_from, day) AND coalesce(date_to, day) "
        "AND (startswith(key, 'app ') OR any_path OR regexp_like(path, pattern))"
    )
    sort_key = F.struct(F.col("priority").isNull(), "priority", "product_id")
    return (
        keyed_contacts.join(broadcast_if_small(keyed_rules), join_condition, "left")
        .groupBy("contact_id", "host")
        .agg(
            F.min(F.when(F.col("product_id").isNotNull(), sort_key)).product_id.alias(
                "object_id"
            ),
            F.size(F.collect_set("product_id")).cast("bigint").alias("candidates"),
        )
    )
