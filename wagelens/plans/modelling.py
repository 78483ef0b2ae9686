"""Train a model on one release and score the next."""

from typing import Protocol

from pyspark.sql import DataFrame

from wagelens.sources.parquet import write_parquet


class ReleaseModel(Protocol):
    """Interface of the ``going_wage``, ``occupation``, ``denial`` and ``pay_unit`` modules in ``models``."""

    def train(self, release: DataFrame, model_path: str) -> None: ...

    def score(self, release: DataFrame, model_path: str) -> DataFrame: ...

    def evaluate(self, scored: DataFrame) -> DataFrame: ...


def score_release(
    model: ReleaseModel, release: DataFrame, model_path: str, output: str
) -> DataFrame:
    """Score a release with a saved model, write the ``scores`` and ``evaluation`` tables, and return the scores."""
    scores = write_parquet(model.score(release, model_path), f"{output}/scores")
    write_parquet(model.evaluate(scores), f"{output}/evaluation")
    return scores


def train_and_score(
    model: ReleaseModel, train_release: DataFrame, test_release: DataFrame, output: str
) -> DataFrame:
    """Train on the earlier ``train_release`` only, save the model to ``output/model``, and score ``test_release``."""
    model.train(train_release, f"{output}/model")
    return score_release(model, test_release, f"{output}/model", output)
