"""Graph analytics on clients linked by shared identifiers and on the card-terminal graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from fraudmart.fraud.master_data import MasterData, get_blacklisted_passports
from fraudmart.functions.values import has_value, is_true
from fraudmart.operators.frames import having, union_all
from fraudmart.operators.graph import connected_components, find_nearest_sources
from fraudmart.operators.sequence import top_n_per_group
from fraudmart.operators.skew import HotKeys, salted_join, prepare_for_skew_join
from fraudmart.runtime import materialize
from fraudmart.schemas import ACCOUNTS, CLIENTS

# An identifier shared by more clients is a placeholder (e.g. a call centre's phone) and is ignored.
MAX_CLIENTS_PER_IDENTIFIER = 50


def _get_client_ids(master: MasterData) -> DataFrame:
    return having(master.history(CLIENTS), "client_id").select("client_id").distinct()


def find_shared_identifiers(
    master: MasterData, max_clients: int = MAX_CLIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Return each shared passport, phone and account with a sorted array of its ``clients``."""
    clients = having(master.history(CLIENTS), "client_id")
    account_owners = (
        master.history(ACCOUNTS)
        .withColumnRenamed("client", "client_id")
        .join(
            prepare_for_skew_join(_get_client_ids(master), "client_id"),
            "client_id",
            "left_semi",
        )
    )
    identifiers = union_all(
        df.filter(has_value(column)).select(
            concat(lit(f"{column}:"), column).alias("value"), "client_id"
        )
        for df, column in [
            (clients, "passport_num"),
            (clients, "phone"),
            (account_owners, "account_num"),
        ]
    )
    # max_clients + 1 rows are enough to detect a placeholder, which keeps collect_list bounded.
    return (
        top_n_per_group(
            identifiers.distinct(),
            ["value"],
            [col("client_id")],
            max_clients + 1,
            "place",
        )
        .groupBy("value")
        .agg(sort_array(collect_list("client_id")).alias("clients"))
        .filter(size("clients").between(2, max_clients))
    )


def find_client_components(
    master: MasterData, max_clients: int = MAX_CLIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Return every client with the id and size of its connected component."""
    star_edges = find_shared_identifiers(master, max_clients).select(
        explode(F.slice("clients", 2, max_clients)).alias("node"),
        col("clients")[0].alias("other"),
    )
    members = connected_components(materialize(star_edges)).toDF(
        "client_id", "group_id"
    )
    component_sizes = members.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    linked_clients = salted_join(
        members, component_sizes, "group_id", "inner"
    ).unionByName(component_sizes.withColumn("client_id", col("group_id")))
    return (
        _get_client_ids(master)
        .join(linked_clients, "client_id", "left")
        .select(
            "client_id",
            coalesce("group_id", "client_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def compute_distance_to_blacklist(
    master: MasterData, max_clients: int = MAX_CLIENTS_PER_IDENTIFIER
) -> DataFrame:
    """Compute the hop count from each reachable client to the nearest blacklisted client."""
    memberships = find_shared_identifiers(master, max_clients).select(
        explode("clients").alias("node"), col("value").alias("group")
    )
    blacklisted_clients = having(master.history(CLIENTS), "client_id").join(
        get_blacklisted_passports(master.blacklist()), "passport_num", "left_semi"
    )
    sources = blacklisted_clients.select(col("client_id").alias("node")).distinct()
    return find_nearest_sources(memberships, sources).select(
        col("node").alias("client_id"), "hops", col("source").alias("nearest_listed")
    )


def propagate_risk(
    labelled_df: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank over cards and terminals, seeded by cards with confirmed fraud.

    The graph is bipartite, so one side's scores at two consecutive iterations determine the other
    side's scores one iteration later. Tracking both, as ``risk`` and ``next_risk``, lets each
    iteration propagate along the edges in one direction instead of two.
    """
    if iterations < 1:
        raise ValueError("risk needs at least one step to reach the terminals")
    edges = materialize(
        having(labelled_df, "card_num", "terminal")
        .groupBy(col("card_num").alias("card"), "terminal")
        .agg(is_true(bool_or("fraud_verdict")).alias("fraud"))
    )
    edge_count, seed_count = edges.agg(
        count("*"), count_distinct(when(col("fraud"), col("card")))
    ).first()
    hot_keys = {
        side: HotKeys.find(edges, side, edge_count) for side in ("card", "terminal")
    }
    seed_weights = {
        "card": when(bool_or("fraud"), 1 / max(seed_count, 1)).otherwise(0.0),
        "terminal": lit(0.0),
    }
    degree = count("*").alias("degree")

    def propagate(nodes: DataFrame, src: str, dst: str) -> DataFrame:
        messages = hot_keys[src].join(hot_keys[src].salt(edges, dst), nodes, "inner")
        restart = (1 - damping) * seed_weights[dst]
        return messages.groupBy(dst).agg(
            degree,
            *[
                (restart + damping * F.sum(col(risk_col) / col("degree"))).alias(
                    risk_col
                )
                for risk_col in ("risk", "next_risk")
            ],
        )

    src, dst = "card", "terminal"
    nodes = edges.groupBy(src).agg(
        degree,
        seed_weights[src].alias("risk"),
        ((1 - damping) * seed_weights[src]).alias("next_risk"),
    )
    for _ in range(iterations - 1):
        nodes, src, dst = propagate(nodes, src, dst), dst, src
    nodes = materialize(nodes)
    final_scores = [
        (nodes, src, "next_risk"),
        (propagate(nodes, src, dst), dst, "risk"),
    ]
    return union_all(
        df.select(
            lit(kind).alias("node_kind"),
            col(kind).alias("node_key"),
            col(risk_col).alias("risk"),
        )
        for df, kind, risk_col in final_scores
    )
