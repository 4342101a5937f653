"""Substring matching of exclusion tokens against logins and names."""

import re
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.operators.relational import conform_schema, join_lookup
from rollcall.schemas import TOKENS_TABLE

SERVICE_LOGIN = "service_login"
ADMIN_NAME = "admin_name"


class TokenList:
    """Literal tokens matched as substrings anywhere in a text, even inside a person's name.

    A list of at most ``inline_limit`` rows is collected once and inlined into the expression, so
    matching needs no shuffle. A longer list stays a DataFrame and is joined to each text's
    substrings.
    """

    def __init__(
        self, exclusion_tokens: DataFrame, applies_to: str, inline_limit: int = 1000
    ):
        is_applicable = (F.col("applies_to") == applies_to) & (F.col("token") != "")
        tokens = conform_schema(exclusion_tokens, TOKENS_TABLE, ["token", "applies_to"])
        self.table = tokens.filter(is_applicable).select("token")
        self._inline_limit = inline_limit

    def find(self, df: DataFrame, text: Column) -> DataFrame:
        """Add a ``tokens`` array column holding the distinct tokens found in ``text``."""
        if self._inline is None:
            return self._find_by_join(df.withColumn("text", text)).drop("text")
        tokens = F.when(self._any_in(text), F.lit(self._inline).cast("array<string>"))
        matches = F.filter(tokens, lambda token: F.contains(text, token))
        return df.withColumn("tokens", F.coalesce(matches, F.array()))

    def exclude(self, df: DataFrame, text: Column) -> DataFrame:
        """Drop rows whose ``text`` contains any token. Rows with a null ``text`` are kept."""
        if self._inline is None:
            return self.find(df, text).filter(F.size("tokens") == 0).drop("tokens")
        return df.filter(~self._any_in(text).eqNullSafe(True))

    def _any_in(self, text: Column) -> Column:
        return (
            text.rlike("|".join(map(re.escape, self._inline)))
            if self._inline
            else F.lit(False)
        )

    @cached_property
    def _inline(self) -> list[str] | None:
        token_rows = self.table.take(self._inline_limit + 1)
        if len(token_rows) > self._inline_limit:
            return None
        return sorted({row.token for row in token_rows})

    def _find_by_join(self, df: DataFrame) -> DataFrame:
        token_lengths = self.table.agg(F.collect_set(F.length("token"))).first()[0]
        substrings = (
            df.select("text")
            .distinct()
            .withColumn("length", F.explode(F.lit(token_lengths)))
            .filter(F.col("length") <= F.length("text"))
            .withColumn(
                "start", F.expr("explode(sequence(1, length(text) - length + 1))")
            )
            .select("text", F.substr("text", "start", "length").alias("token"))
        )
        matches = substrings.join(self.table, "token", "left_semi")
        tokens_by_text = matches.groupBy("text").agg(
            F.collect_set("token").alias("tokens")
        )
        return join_lookup(df, tokens_by_text, "text").withColumn(
            "tokens", F.coalesce("tokens", F.array())
        )
