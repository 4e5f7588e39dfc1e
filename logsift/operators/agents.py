"""User-agent classification: operating system and bot flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.functions.accesslog import is_bot, os_family


def with_os(logs: DataFrame, agent_col: str = "agent") -> DataFrame:
    """Add ``os``: windows, mac or linux by first substring match, else ''."""
    return logs.withColumn("os", os_family(F.col(agent_col)))


def with_bot(logs: DataFrame, agent_col: str = "agent", markers: tuple[str, ...] = ("bot",)) -> DataFrame:
    """Add ``bot``: the agent contains a marker, case-insensitively (NULL agent: NULL)."""
    return logs.withColumn("bot", is_bot(F.col(agent_col), markers))


def unclassified_agents(logs: DataFrame, bot: bool, min_length: int = 15) -> DataFrame:
    """Rows with the given bot flag, no recognised OS and an agent over ``min_length`` characters.

    A NULL bot flag fails both choices, so NULL agents are never returned.
    """
    classified = with_bot(with_os(logs))
    return classified.filter(
        (F.col("bot") == F.lit(bot)) & (F.col("os") == "") & (F.length("agent") > min_length)
    )
