"""Classify accounts as employee, contractor, admin or service without a token list."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.groups import parse_group_list
from rollcall.functions.text import strip_and_lowercase
from rollcall.learning.training import SCORE_DIGITS, cross_fit, score
from rollcall.operators.relational import conform_schema, get_last_per_key, drop_nulls
from rollcall.schemas import ACCOUNT_FLAG_COLUMNS, LABELS_TABLE
from rollcall.session import repartition_if_small

ACCOUNT_KINDS = ["employee", "contractor", "admin", "service"]


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return the logins whose valid labels all agree, with the agreed value as ``label``."""
    return (
        conform_schema(labels, LABELS_TABLE, ["login", "account_kind"])
        .filter(F.col("account_kind").isin(ACCOUNT_KINDS))
        .groupBy("login")
        .agg(F.min("account_kind").alias("label"), F.max("account_kind").alias("other"))
        .filter("label = other")
        .drop("other")
    )


def train_account_kind_model(
    accounts: DataFrame, labels: DataFrame, separator: str = ",", seed: int = 0
) -> tuple[DataFrame, PipelineModel]:
    """Return each login's out-of-fold prediction and a model for scoring later exports."""
    labelled = _build_features(accounts, separator).join(
        get_unanimous_labels(labels), "login", "left"
    )
    target = F.array_position(F.lit(ACCOUNT_KINDS), F.col("label")) - 1
    training_df = labelled.withColumn("target", target)
    fit_result = cross_fit(
        training_df, "login", len(ACCOUNT_KINDS), seed, with_full_model=True
    )
    return (
        fit_result.scored.select("login", "label", *_prediction_columns()),
        fit_result.full_model,
    )


def predict_account_kinds(
    model: PipelineModel, accounts: DataFrame, separator: str = ","
) -> DataFrame:
    """Predict the account kind of each login in another export using a saved model."""
    return score(model, _build_features(accounts, separator)).select(
        "login", *_prediction_columns()
    )


def accuracy_per_kind(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the held-out predictions for each label."""
    return (
        predictions.filter(F.isnotnull("label"))
        .groupBy("label")
        .agg(
            F.count("*").alias("logins"),
            F.count_if(F.col("predicted_kind") == F.col("label")).alias("agreeing"),
        )
        .withColumn("accuracy", F.col("agreeing") / F.col("logins"))
    )


def _prediction_columns() -> list[Column]:
    confidence = F.array_max("probabilities")
    position = F.array_position("probabilities", confidence).cast("int")
    return [
        F.element_at(F.lit(ACCOUNT_KINDS), position).alias("predicted_kind"),
        F.round(confidence, SCORE_DIGITS).alias("confidence"),
    ]


def _build_features(accounts: DataFrame, separator: str) -> DataFrame:
    """Extract group, word, login trigram and categorical features from each login's latest row."""
    surname = F.substring_index("name", " ", -1)
    attributes = {
        "login shape": F.regexp_replace("login", r"\p{L}{2,}", "x"),
        "surname in login": F.contains(strip_and_lowercase("login"), surname),
        "surname in email": F.contains("email", surname),
        **{f"no {column}": F.isnull(column) for column in ("name", "email", "title")},
        **{flag: F.col(flag) for flag in ACCOUNT_FLAG_COLUMNS},
    }
    attribute_tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in attributes.items()
    ]
    text = F.concat_ws(" ", strip_and_lowercase("title"), "name", "email")
    padded_login = F.concat(F.lit("<"), strip_and_lowercase("login"), F.lit(">"))
    features = F.concat(
        parse_group_list(F.coalesce("member_of", F.lit("")), separator),
        F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0),
        F.regexp_extract_all(padded_login, F.lit("(?=(...))"), 1),
        F.array(*attribute_tokens),
    )
    selected_df = drop_nulls(accounts, "login").select(
        "login",
        "modified",
        "name",
        "email",
        "title",
        "member_of",
        *ACCOUNT_FLAG_COLUMNS,
    )
    latest_df = get_last_per_key(selected_df, ["login"], ["modified"])
    return repartition_if_small(latest_df).select("login", features.alias("traits"))
