"""Shell-history projections: kind, severity and URL of each command."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import rules as R
from logsift.functions.text import WS, first_match

# First http(s) URL in the original-case command; scheme is case-sensitive.
URL_PATTERN = rf"(https?://[^{WS}]+)"

MEASUREMENT = "bash_history"


def command_kind(command: Column, rules: R.Rules = R.SHELL_KINDS) -> Column:
    return R.by_substring(F.lower(command), rules, R.SHELL_DEFAULT_KIND)


def command_severity(kind: Column, rules: R.Rules = R.SHELL_SEVERITY) -> Column:
    return R.by_value(kind, rules, R.SHELL_DEFAULT_SEVERITY)


def classify_commands(df: DataFrame, rules: R.Rules = R.SHELL_KINDS, col: str = "command") -> DataFrame:
    """Add ``event_type``: the first rule with a substring in the lower-cased command."""
    return df.withColumn("event_type", command_kind(F.col(col), rules))


def grade_commands(df: DataFrame, rules: R.Rules = R.SHELL_SEVERITY) -> DataFrame:
    """Add ``severity`` from the command kind."""
    return df.withColumn("severity", command_severity(F.col("event_type"), rules))


def extract_urls(df: DataFrame, col: str = "command") -> DataFrame:
    """Add ``url``: the first HTTP(S) URL of the command, or null."""
    return df.withColumn("url", first_match(F.col(col), URL_PATTERN))


def shell_keep(message: Column) -> Column:
    return F.length(message) > 0


def shell_columns(message: Column) -> dict[str, Column]:
    """Output columns of a ``bash_history`` record built from a stripped line."""
    kind = command_kind(message)
    return {
        "measurement": F.lit(MEASUREMENT),
        "command": message,
        "event_type": kind,
        "severity": command_severity(kind),
        "url": first_match(message, URL_PATTERN),
    }


def normalize_shell(df: DataFrame, message: str = "message") -> DataFrame:
    """Stripped shell lines to ``bash_history`` records; empty lines dropped.

    ``message`` becomes ``command``; other columns pass through.
    """
    cols = shell_columns(F.col(message))
    out = df.filter(shell_keep(F.col(message))).withColumns(
        {k: v for k, v in cols.items() if k not in ("event_type", "severity")}
    )
    out = classify_commands(out).transform(grade_commands)
    return out.drop(message) if message != "command" else out
