"""Entity resolution for employees who appear under multiple ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    length,
    lower,
    regexp_replace,
    trim,
    when,
)

from driftload.operators.components import component_roots
from driftload.operators.skew import join_lookup
from driftload.sources.warehouse import Warehouse

_MIN_PHONE_DIGITS = 7


def link_duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids into connected components linked by shared email addresses or phone numbers.

    Returns every id with its component's minimum id and size. Ids that share a contact are linked
    to the minimum id rather than pairwise, so a shared mailbox adds only one edge per user.
    """
    records = (
        Warehouse(spark, data_dir).read("employee_records").where("id IS NOT NULL")
    )
    digits = regexp_replace("phone", "[^0-9]+", "")
    email = when(col("email").contains("@"), lower(trim("email")))
    phone = when(length(digits) >= _MIN_PHONE_DIGITS, digits)
    contacts = (
        records.select("id", explode(array(email, phone)).alias("contact"))
        .where("contact IS NOT NULL")
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("least_id"), count("*").alias("users"))
        .where("users > 1")
    )
    roots = component_roots(
        join_lookup(contacts, shared_contacts, ["contact"]).select("id", "least_id")
    )

    component_sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    root_nodes = component_sizes.selectExpr("*", "root AS node")
    members = join_lookup(roots, component_sizes, ["root"]).unionByName(root_nodes)
    return (
        records.select("id")
        .distinct()
        .join(members.withColumnRenamed("node", "id"), "id", "left")
        .selectExpr("id", "nvl(root, id) AS group_id", "nvl(size, 1) AS group_size")
    )
