"""Store evaluation metrics alongside a model."""

import json
import logging
from datetime import datetime

from pyspark.sql import SparkSession

from cartlake.storage import files

log = logging.getLogger(__name__)


def report_model_metrics(
    spark: SparkSession, model_root: str, held_out_from: datetime, **metrics: float
) -> None:
    """Log how a model did on the orders that were held out, and store that as ``quality.json`` in its folder."""
    report = json.dumps({"held_out_from": held_out_from.isoformat(), **metrics})
    log.info("Quality of the model in %s: %s", model_root, report)
    files.write_text(spark, f"{model_root}/quality.json", report)
