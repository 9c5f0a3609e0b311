"""Journal projections: kind, severity and extracted fields of each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions import rules as R
from logsift.functions.text import WS, contains_any, first_match, to_long

MEASUREMENT = "systemd_journald"

SERVICE = r"^([a-zA-Z0-9_.@-]+)"
PID = r"\[(\d+)\]"
USER = rf"user[={WS}]([a-zA-Z0-9_-]+)"
USER_FALLBACK = r"for ([a-zA-Z0-9_-]+)"
SRC_IP_TYPED = r"from ([0-9.]+)"
SRC_IP_LENIENT = r"from ([0-9]{1,3}(?:\.[0-9]{1,3}){3})"
SESSION_TYPED = rf"session[{WS}]+(\d+)"
SESSION_LENIENT = rf"session[{WS}]+([0-9]+)"


def journal_kind(lc: Column, rules: R.Rules = R.JOURNAL_KINDS) -> Column:
    return R.by_substring(lc, rules, R.JOURNAL_DEFAULT_KIND)


def journal_severity(lc: Column, rules: R.Rules = R.JOURNAL_SEVERITY) -> Column:
    return R.by_substring(lc, rules, R.JOURNAL_DEFAULT_SEVERITY)


def journal_fields(message: Column, lc: Column, profile: str = "typed") -> dict[str, Column]:
    """service, pid, user, src_ip and session_id from a stripped line."""
    if profile == "typed":
        return {
            "service": first_match(message, SERVICE),
            "pid": to_long(first_match(message, PID)),
            "user": first_match(message, USER),
            "src_ip": first_match(message, SRC_IP_TYPED),
            "session_id": to_long(first_match(lc, SESSION_TYPED)),
        }
    return {
        "service": first_match(message, SERVICE),
        "pid": first_match(message, PID),
        "user": F.coalesce(first_match(message, USER), first_match(message, USER_FALLBACK)),
        "src_ip": first_match(message, SRC_IP_LENIENT),
        "session_id": first_match(lc, SESSION_LENIENT),
    }


def journal_keep(lc: Column, profile: str = "typed") -> Column:
    """typed keeps every line (even empty); lenient keeps keyword lines."""
    if profile == "typed":
        return F.lit(True)
    return contains_any(lc, list(R.USEFUL_JOURNAL_KEYWORDS))


def journal_columns(message: Column, lc: Column, profile: str = "typed") -> dict[str, Column]:
    cols = {
        "measurement": F.lit(MEASUREMENT),
        "event_type": journal_kind(lc),
        "severity": journal_severity(lc),
        "message": message,
    }
    cols.update(journal_fields(message, lc, profile))
    return cols


def classify_journal(df: DataFrame, rules: R.Rules = R.JOURNAL_KINDS, message: str = "message") -> DataFrame:
    return df.withColumn("event_type", journal_kind(F.lower(F.col(message)), rules))


def grade_journal(df: DataFrame, rules: R.Rules = R.JOURNAL_SEVERITY, message: str = "message") -> DataFrame:
    return df.withColumn("severity", journal_severity(F.lower(F.col(message)), rules))


def extract_journal_fields(df: DataFrame, profile: str = "typed", message: str = "message") -> DataFrame:
    lc = "__lc"
    out = df.withColumn(lc, F.lower(F.col(message)))
    return out.withColumns(journal_fields(F.col(message), F.col(lc), profile)).drop(lc)


def keep_useful_journal(df: DataFrame, keywords=R.USEFUL_JOURNAL_KEYWORDS, message: str = "message") -> DataFrame:
    """Keep lines whose lower-cased text contains any keyword."""
    return df.filter(contains_any(F.lower(F.col(message)), list(keywords)))


def normalize_journal(df: DataFrame, profile: str = "typed", message: str = "message") -> DataFrame:
    """Stripped journal lines to ``systemd_journald`` records.

    ``typed`` keeps every line, even an empty one; ``lenient`` keeps keyword
    lines and leaves the integers as text.
    """
    lc = "__lc"
    out = df.withColumn(lc, F.lower(F.col(message)))
    if profile != "typed":
        out = out.filter(journal_keep(F.col(lc), profile))
    return out.withColumns(journal_columns(F.col(message), F.col(lc), profile)).drop(lc)
