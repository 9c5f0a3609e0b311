"""Live alerts: SSH logins whose user then ran dangerous commands.

Logins come from the journal and commands from history files, in any order.  The stream keeps the
first copy of every line; each batch then looks again at the hours that its lines fall in, host by
host, and corrects the alerts of the logins there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.functions.windows import rows_around
from logsift.plans import base
from logsift.plans.investigations import ACCEPTED_LOGIN

HOUR = 3600
LINE = ["host", "origin", "byte_offset"]
STEPS = {"download_at": "download", "privilege_at": "privilege_escalation", "persistence_at": "persistence"}


def _hour(at: str) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(HOUR * 1_000_000))


def watched_lines(journal: DataFrame, shell: DataFrame) -> DataFrame:
    """Accepted logins and the commands that matter, each with the history file of its user."""
    user = F.regexp_extract("value", ACCEPTED_LOGIN, 1)
    logins = journal.where(F.col("value").rlike(ACCEPTED_LOGIN)).select(
        *LINE, "landed_at", "line_id", F.when(user == "root", "/root/.bash_history").otherwise(F.concat(F.lit("/home/"), user, F.lit("/.bash_history"))).alias("history"),
        user.alias("user"), F.regexp_extract("value", ACCEPTED_LOGIN, 2).alias("src_ip"))
    commands = base.shell_records(shell).where((F.col("severity") == "critical") | F.col("event_type").isin(*STEPS.values()))
    commands = commands.select(*LINE, "landed_at", "line_id", F.col("origin").alias("history"), "event_type", "severity")
    return logins.unionByName(commands, allowMissingColumns=True)


def first_copies(lines: DataFrame) -> DataFrame:
    """The earliest read of each line, with every hour in which it was read."""
    values = [c for c in lines.columns if c not in LINE]
    return lines.groupBy(*LINE).agg(F.min(F.struct(*values)).alias("line"), F.collect_set(_hour("landed_at")).alias("hours"))


def by_hour(copies: DataFrame) -> DataFrame:
    """One row for each hour in which a line was read; it is ``current`` only in that of its first copy.

    A first copy that arrives late thereby takes the line out of the hour where it was before.
    """
    rows = copies.select(*LINE, F.explode("hours").alias("hour"), "line.*")
    return rows.withColumn("current", F.col("hour") == _hour("landed_at"))


def break_ins(lines: DataFrame) -> DataFrame:
    """Every login with what its user ran in the hour after it, up to that user's next login."""
    logins, commands = lines.where("user is not null"), lines.where("user is null")
    ran = rows_around(commands, logins, ["host", "history"], "landed_at", ["line_id"], HOUR)
    ran = ran.where(F.unix_micros("landed_at") - F.unix_micros("earlier.landed_at") <= HOUR * 1_000_000)
    steps = [F.min(F.when(F.col("event_type") == kind, F.col("landed_at"))).alias(name) for name, kind in STEPS.items()]
    ran = ran.groupBy(F.col("earlier.line_id").alias("line_id")).agg(F.count_if(F.col("severity") == "critical").alias("critical"), *steps)
    return logins.join(ran, "line_id", "left").select(
        *LINE, "hour", "line_id", "user", "src_ip", F.col("landed_at").alias("login_at"), F.coalesce("critical", F.lit(0)).alias("critical"), *STEPS)
