"""Predict values for new records using models trained on earlier deliveries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    log,
    lower,
    regexp_substr,
    split,
    trim,
    try_divide,
    upper,
    when,
)

from driftload.functions.expressions import finite_or_null
from driftload.functions.times import timestamp_literal
from driftload.models.regression import hash_words, train_and_score, with_features
from driftload.plans.calendar import TRAINING_CUTOFF
from driftload.sources.warehouse import Warehouse
from driftload.staff import first_pay_line


def learn_base_pay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict base pay for records arriving at or after ``cutoff`` to help detect wrong amounts.

    Currency, seniority, role and location affect pay multiplicatively, so the model is log-linear.
    It is saved as ``base_pay_model``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    pay_records = (
        warehouse.read("employee_records")
        .withColumn("base", first_pay_line("Base"))
        .where("base.value > 0")
        .withColumn("label", log("base.value"))
    )
    text_features = _role_and_location_features() | {
        "currency": array(upper(trim("base.currency")))
    }
    features_df = with_features(
        pay_records,
        text_features,
        _career_features() | {"satisfaction": _null_if_out_of_range(_score(), 0, 20)},
    )
    before_cutoff = col("arrived_at") < timestamp_literal(cutoff)
    path = warehouse.next_edition("base_pay_model")
    return train_and_score(
        features_df.where(before_cutoff), features_df.where(~before_cutoff), path
    ).selectExpr("record_id", "base.value AS base_pay", "exp(estimate) AS expected_pay")


def impute_satisfaction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Return actual and predicted satisfaction scores for records arriving at or after ``cutoff``.

    Predictions serve as imputed values where the score is missing, and show the model's accuracy
    where it is present. The model is saved as ``satisfaction_model``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    pay_columns = {
        name.lower(): first_pay_line(name)["value"]
        for name in ("Base", "Bonus", "Benefits")
    }
    records = warehouse.read("employee_records").withColumns(
        {"label": _score(), **pay_columns}
    )
    # Ratios to base pay are comparable across currencies.
    pay_ratios = {
        name: _null_if_out_of_range(try_divide(name, "base"), 0, 1)
        for name in ("bonus", "benefits")
    }
    features_df = with_features(
        records, _role_and_location_features(), _career_features() | pay_ratios
    )
    before_cutoff = col("arrived_at") < timestamp_literal(cutoff)
    train_df = features_df.where(before_cutoff & isnotnull("label"))
    path = warehouse.next_edition("satisfaction_model")
    return train_and_score(
        train_df, features_df.where(~before_cutoff), path
    ).selectExpr("record_id", "label AS score", "estimate AS estimated_score")


def _score() -> Column:
    return finite_or_null(
        coalesce("attributes.satisfactionscore", "attributes.satisfactionscoe")
    )


def _role_and_location_features() -> dict[str, Column]:
    """Build position and state features. Positions are tokenized to cover new level/role pairs."""
    return {
        "position": hash_words(split(lower(trim("attributes.position")), r"\s+")),
        "state": array(lower(trim("address.state"))),
    }


def _career_features() -> dict[str, Column]:
    year = regexp_substr("attributes.joinedon", lit(r"\d{4}")).cast("int")
    return {
        "joined": _null_if_out_of_range(year, 1940, 2100) - 2000,
        "performance": _null_if_out_of_range(col("attributes.performancescore"), 0, 20),
        "team_size": _null_if_out_of_range(col("attributes.teamsize"), 0, 200),
    }


def _null_if_out_of_range(value: Column, min_value: float, max_value: float) -> Column:
    """Replace out-of-range values with null so a single outlier cannot distort the model."""
    return when(value.between(min_value, max_value), value)
