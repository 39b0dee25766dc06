"""Clustering, principal component analysis and anomaly detection on cell compositions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from cytotally.models.covariance import principal_components, with_mahalanobis
from cytotally.models.kmeans import fit_kmeans
from cytotally.plans.cohort import CELL_COMPOSITION, Cohort, baseline_profiles
from cytotally.runtime import checkpoint
from cytotally.schemas import POPULATIONS, SAMPLES, Dataset
from cytotally.sources.store import Store

MEAN_PROFILES = Dataset(
    "immune_profiles",
    "cluster bigint, n_subjects bigint, "
    + ", ".join(f"{p} double" for p in POPULATIONS),
)

# The 99.9th percentile of the chi-square distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.467


def _log_counts(samples: DataFrame) -> DataFrame:
    """Log-transform the rows with complete, non-negative counts. A pseudocount of 0.5 avoids log(0)."""
    valid_samples = CELL_COMPOSITION.complete(samples).filter(
        f"least({', '.join(POPULATIONS)}) >= 0"
    )
    return valid_samples.withColumns({p: expr(f"ln({p} + 0.5D)") for p in POPULATIONS})


def cluster_immune_profiles(
    store: Store,
    n_clusters: int = 4,
    sample_type: str = Cohort.sample_type,
    seed: int = 0,
) -> DataFrame:
    """Cluster the subjects by their baseline percentages, and save the cluster means to `MEAN_PROFILES`."""
    profiles = checkpoint(baseline_profiles(store.read(SAMPLES), sample_type))
    model = fit_kmeans(profiles, "subject", POPULATIONS, n_clusters, seed)
    columns = [range(len(model.sizes)), model.sizes.astype(int), *model.means.T]
    cluster_means = store.spark.createDataFrame(
        pa.table(columns, MEAN_PROFILES.columns), MEAN_PROFILES.schema
    )
    store.replace(MEAN_PROFILES, cluster_means.coalesce(1))
    return model.assign(profiles).select("subject", "cluster", "distance")


def compute_principal_components(samples: DataFrame) -> DataFrame:
    """Run PCA on the centred log-ratios, which avoid the constant-sum constraint of percentages."""
    mean_log_sql = f"({' + '.join(POPULATIONS)}) / {len(POPULATIONS)}"
    log_ratios = _log_counts(samples).selectExpr(
        *[f"{p} - {mean_log_sql} AS {p}" for p in POPULATIONS]
    )
    components_df = principal_components(
        log_ratios, POPULATIONS, components=len(POPULATIONS) - 1
    )
    return components_df.withColumnRenamed("column", "population")


def compute_anomaly_scores(
    samples: DataFrame, threshold: float = ANOMALY_THRESHOLD, min_rows: int = 30
) -> DataFrame:
    """Score each sample by the Mahalanobis distance of its log-ratios within its sample type."""
    *ratio_columns, reference_column = POPULATIONS
    id_columns = ["sample", "subject", "sample_type"]
    log_counts = _log_counts(samples.dropna(subset="sample_type"))
    log_ratios = log_counts.selectExpr(
        *id_columns, *[f"{p} - {reference_column} AS {p}" for p in ratio_columns]
    )
    is_anomaly = coalesce(col("score") > threshold, lit(False)).alias("unusual")
    return with_mahalanobis(
        log_ratios, ["sample_type"], ratio_columns, min_rows
    ).select(*id_columns, "score", is_anomaly)
