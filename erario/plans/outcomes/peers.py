"""Benchmark each city's school score against its socioeconomic peers by band, nearest neighbours or cluster."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.labels import socioeconomic_band
from erario.functions.numbers import ratio
from erario.operators.clustering import with_clusters
from erario.operators.groups import (
    first_per_key,
    with_group_aggregates,
    join_group_summary,
)
from erario.operators.neighbours import AXES, COORDINATE_BITS, find_nearest_neighbours
from erario.scratch import checkpoint
from erario.sources.exports import read_table
from erario.tables import INDICATORS

# Weights that put the social indicators on a comparable scale.
SOCIAL_WEIGHTS = {
    "nivel_socioeconomico_inse": Decimal("2"),
    "idhm_longevidade": Decimal("25"),
    "cobertura_atencao_basica": Decimal("0.05"),
}

# Every weighted indicator is an integer multiple of this step, fewer than 2**19 steps from zero.
_QUANTIZATION_STEP = Decimal("0.0005")


def rank_within_social_band(indicators: DataFrame) -> DataFrame:
    """Rank each city's early-grade score within its year and socioeconomic band, and compare it with the band mean.

    Scores have one decimal place, so the window functions run over each band's histogram instead of its cities.
    """
    scores = indicators.select(
        "id_ibge",
        "ano",
        socioeconomic_band(F.col("nivel_socioeconomico_inse")).alias("inse_band"),
        F.col("nota_ideb_anos_iniciais").alias("ideb"),
    ).dropna()
    score_keys = ["ano", "inse_band", "ideb"]
    band_window = Window.partitionBy("ano", "inse_band")
    n_peers = F.sum("count").over(band_window)
    score_sum = F.sum(F.col("ideb") * F.col("count")).over(band_window)
    rankings = (
        scores.groupBy(*score_keys)
        .count()
        .select(
            *score_keys,
            n_peers.alias("n_peers"),
            ratio(score_sum, n_peers).alias("peer_mean"),
            (
                F.sum("count").over(band_window.orderBy(F.desc("ideb")))
                - F.col("count")
                + 1
            ).alias("peer_rank"),
            (F.col("ideb") * n_peers > score_sum).alias("above_peers"),
        )
    )
    return join_group_summary(scores, rankings, score_keys)


def find_nearest_peers(indicators: DataFrame, n_peers: int = 5) -> DataFrame:
    """Find each scored city's ``n_peers`` nearest neighbours in the same year, by weighted social indicators."""
    offset = 1 << (COORDINATE_BITS - 1)
    coordinates = (
        (
            (F.col(name) * int(weight / _QUANTIZATION_STEP)).cast("bigint") + offset
        ).alias(axis)
        for axis, (name, weight) in zip(AXES, SOCIAL_WEIGHTS.items())
    )
    points = indicators.select(
        "id_ibge", "ano", F.col("nota_ideb_anos_iniciais").alias("ideb"), *coordinates
    ).dropna()
    return find_nearest_neighbours(points, "id_ibge", ["ano"], n_peers).select(
        "id_ibge",
        "ano",
        F.col("neighbour_order").alias("peer_order"),
        F.col("neighbour.id_ibge").alias("peer_id"),
        (F.col("squared_distance") * _QUANTIZATION_STEP**2)
        .cast("decimal(18,8)")
        .alias("squared_distance"),
        (F.col("ideb") - F.col("neighbour.ideb")).alias("ideb_gap"),
    )


def cluster_cities(indicators: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster cities by social indicators, using each city's latest year with all three present."""
    complete_rows = indicators.select("id_ibge", "ano", *SOCIAL_WEIGHTS).dropna()
    latest_rows = checkpoint(first_per_key(complete_rows, ["id_ibge"], [F.desc("ano")]))
    clustered = with_clusters(
        latest_rows, "peer_group", list(SOCIAL_WEIGHTS), n_clusters
    ).drop(*SOCIAL_WEIGHTS)
    return with_group_aggregates(
        clustered, ["peer_group"], F.count("*").alias("group_size")
    )


def peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's school score with those in the same socioeconomic band."""
    return rank_within_social_band(read_table(spark, data_dir, INDICATORS))


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's five nearest socioeconomic peers per year, as benchmarks for its score."""
    return find_nearest_peers(read_table(spark, data_dir, INDICATORS))


def cluster_peer_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into six socioeconomic peer groups so that results can be compared fairly."""
    return cluster_cities(read_table(spark, data_dir, INDICATORS))
