"""Identity resolution: find customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwater.functions.compare import ascii_lower
from tillwater.operators.components import connected_components
from tillwater.operators.joins import skew_safe_join
from tillwater.runtime import materialize, materialize_if_expensive


def cluster_customer_identities(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively connected by shared emails or phone numbers.

    Accounts that share a contact are linked to the lowest customer ID rather than pairwise, so a
    phone number shared by a million accounts produces only a million edges.
    """
    accounts = materialize_if_expensive(
        customers.select("customer_id", "email", "phone")
    )
    email_key_sql = f"concat('email ', {ascii_lower('email')})"
    phone_key_sql = "concat('phone ', nullif(regexp_replace(phone, '[^0-9]', ''), ''))"
    contacts = accounts.selectExpr(
        "customer_id AS a", f"explode(array({email_key_sql}, {phone_key_sql})) contact"
    )
    contacts = contacts.where("contact IS NOT NULL")
    contact_stats = contacts.groupBy("contact").agg(
        F.expr("min(a) AS b"), F.expr("count(*) AS holders")
    )
    shared_contacts = materialize_if_expensive(
        contact_stats.where("holders > 1").select("contact", "b")
    )
    edges = skew_safe_join(contacts, shared_contacts, "contact", "inner").select(
        "a", "b"
    )

    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.expr("min(node) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    assignments = skew_safe_join(components, clusters, "component").withColumnRenamed(
        "node", "customer_id"
    )
    return accounts.join(assignments, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(cluster_id, customer_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
