"""Model training, evaluation and inference. Each query saves its model and metrics to the store."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fixledger.functions.expressions import first_matching_label
from fixledger.models import fix_time, severity
from fixledger.models.host_clusters import cluster_hosts
from fixledger.operators.issues import get_issues
from fixledger.queries.defaults import output_store
from fixledger.session import checkpoint
from fixledger.sources.store import Store
from fixledger.sources.tables import read_table

log = logging.getLogger(__name__)

CLUSTER_CENTRES = "models.host_cluster_centres"


def _is_holdout(id_column: str) -> Column:
    """Return a predicate for the 20% of IDs held out from training for model evaluation."""
    return col(id_column) % 5 == 0


def _save_and_log_scores(store: Store, model_name: str, scores: DataFrame) -> None:
    log.info(
        "%s model: %s",
        model_name,
        store.replace(f"models.{model_name}_scores", scores).first().asDict(),
    )


def predict_severity(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict severity for findings without a valid label, and for holdout findings alongside the actual label."""
    store = output_store(spark, out)
    roles = {
        "unlabelled": col("actual_severity").isNull(),
        "holdout": _is_holdout("raw_finding_id"),
    }
    raw = read_table(spark, data_dir, "raw_findings", spread=True)
    raw = raw.withColumn("actual_severity", severity.known_severity()).withColumn(
        "row_role", first_matching_label(roles)
    )
    model = severity.SeverityModel(store).train(raw.filter(col("row_role").isNull()))
    output_cols = [
        "raw_finding_id",
        "row_role",
        "actual_severity",
        "predicted_severity",
        "confidence",
    ]
    predictions = checkpoint(
        model.predict(raw.dropna(subset="row_role")).select(
            *output_cols, "baseline_severity"
        )
    )
    _save_and_log_scores(
        store, "severity", severity.accuracy(predictions, "actual_severity")
    )
    return predictions.select(output_cols)


def predict_fix_days(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Predict days to fix for unfinished issues, and for finished holdout issues alongside the actual duration."""
    store = output_store(spark, out)
    has_fix_days = col("fix_days").isNotNull()
    roles = {
        "unfinished": col("end_date").isNull(),
        "holdout": has_fix_days & _is_holdout("finding_object_id"),
    }
    issues = get_issues(read_table(spark, data_dir, "prod_findings")).withColumn(
        "row_role", first_matching_label(roles)
    )
    base_cols = ["finding_object_id", "row_role", "fix_days"]
    issues = checkpoint(issues.select(*base_cols, *fix_time.FEATURES))
    model = fix_time.FixTimeModel(store).train(issues.filter(col("row_role").isNull()))
    predictions = checkpoint(
        model.predict(issues.dropna(subset="row_role")).drop(*fix_time.FEATURES)
    )
    _save_and_log_scores(store, "fix_time", fix_time.mean_absolute_errors(predictions))
    return predictions.select(*base_cols, "predicted_days")


def cluster_host_profiles(
    spark: SparkSession, data_dir: str, k: int = 5, out: str | None = None
) -> DataFrame:
    """Cluster hosts by their distribution of finding categories."""
    clusters = cluster_hosts(read_table(spark, data_dir, "prod_findings"), k)
    output_store(spark, out).replace(CLUSTER_CENTRES, clusters.centres)
    return clusters.hosts
