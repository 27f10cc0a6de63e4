"""Customer identity clusters: codes linked, directly or through a chain, by shared e-mail.

E-mails and codes are the nodes of one graph. E-mail nodes start with a character that sorts after
all code keys, so the smallest node of a component that holds a code is its smallest code key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.fold import fold_text
from tillhouse.operators.components import component_roots

AFTER_CODES = "\U0010ffff"


def code_email_links(docs: DataFrame, customers: DataFrame) -> DataFrame:
    """(code_key, email_key) links from stored customers and landed documents; email may be null."""
    raw = customers.select(F.col("customer_code").alias("code"), F.col("email")).unionByName(
        docs.select(
            F.col("customer.customer_code").alias("code"),
            F.col("customer.personal_info.email").alias("email"),
        )
    ).where(F.col("code").isNotNull())
    email_key = F.lower(F.trim(F.col("email")))
    links = raw.select("code", F.when(email_key != "", email_key).alias("email_key")).distinct()
    keys = links.select("code").distinct().withColumn("code_key", fold_text(F.col("code")))
    return links.join(keys, "code").select("code_key", "email_key").distinct()


def connected_codes(links: DataFrame) -> DataFrame:
    """(code_key, cluster_id) with cluster_id the smallest code key of the component."""
    edges = links.where("email_key is not null").select(
        F.col("code_key").alias("a"), F.concat(F.lit(AFTER_CODES), F.col("email_key")).alias("b")
    )
    roots = component_roots(edges).select(F.col("node").alias("code_key"), "root")
    return links.select("code_key").distinct().join(roots, "code_key", "left").select(
        "code_key", F.coalesce("root", "code_key").alias("cluster_id")
    )


def customer_identity_clusters(docs: DataFrame, customers: DataFrame) -> DataFrame:
    clusters = connected_codes(code_email_links(docs, customers))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("code_key", "cluster_id", "cluster_size")
