"""A logistic regression that is fitted on a bounded share of labelled rows."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightbook.session import work_dir

#: Labelled rows to fit on; more labels than that are thinned out evenly by a hash of the key.
FIT_ROWS = 20_000

#: Each of the many passes over these few rows is one short job of so many tasks.
FIT_PARTITIONS = 4


def bounded_share(labelled: DataFrame, key: str, rows: int = FIT_ROWS) -> DataFrame:
    """About ``rows`` of the labelled rows, or all if there are fewer; always the same ones."""
    share = min(1.0, rows / max(labelled.count(), 1))
    return labelled.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(share * 1_000_000))


def fit(examples: DataFrame, penalty: float = 1e-4) -> LogisticRegressionModel | None:
    """A model of ``label`` (0 or 1) by ``features``; None unless both labels occur."""
    if examples.select("label").distinct().count() < 2:
        return None
    examples = examples.repartition(FIT_PARTITIONS)
    model = LogisticRegression(maxIter=40, regParam=penalty, standardization=False).fit(examples)
    # A model just fitted refers to its session, which can't be sent to tasks once it has observed a write.
    path = f"{work_dir(examples.sparkSession, 'regression')}/model"
    model.save(path)
    return LogisticRegressionModel.load(path)
