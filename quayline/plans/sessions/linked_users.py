"""Link accounts that share sessions and so probably belong to the same person or device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from quayline.operators.components import connected_components
from quayline.operators.joins import lookup_join
from quayline.operators.reuse import materialize


def find_linked_groups(owners: DataFrame) -> DataFrame:
    """Label each user with the minimum userid and the size of their connected component.

    Each user in a shared session gets an edge only to that session's minimum userid. This yields
    the same components as linking all pairs, with just one edge per row.
    """
    user_rows = owners.filter("userid IS NOT NULL")
    user_sessions = user_rows.filter("sessionid IS NOT NULL")
    shared_sessions = (
        user_sessions.groupBy("sessionid")
        .agg(
            F.min("userid").alias("least_user"), F.max("userid").alias("greatest_user")
        )
        .filter("least_user < greatest_user")
    )
    edges = lookup_join(user_sessions, shared_sessions, ["sessionid"]).selectExpr(
        "userid AS a", "least_user AS b"
    )
    user_components = materialize(
        connected_components(edges).toDF("userid", "component"), "linked-users"
    )
    groups = user_components.groupBy("component").agg(
        F.min("userid").alias("group_id"), count("*").alias("group_size")
    )
    return (
        user_rows.select("userid")
        .distinct()
        .join(lookup_join(user_components, groups, ["component"]), "userid", "left")
        .selectExpr(
            "userid",
            "coalesce(group_id, userid) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
