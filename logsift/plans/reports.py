"""Security reports over normalized events: counts, rankings, sequences, joins.

Aggregations rely on map-side partial aggregation, so a hot host or
address is combined before the shuffle.  Per-key sequences (sessions,
serial gaps, login bursts, nearest matches) are computed in time or serial
buckets, never in one window per key, so one busy host cannot pin a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.text import WS, first_match, strip
from logsift.functions.times import micros_to_timestamp
from logsift.functions.windows import nearest_row, next_row, previous_value, top_k
from logsift.operators import audit as audit_ops
from logsift.operators import journal as journal_ops
from logsift.operators import routing
from logsift.plans import base
from logsift.sources.tables import read_table

MICROS = 1_000_000


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _epoch_micros(sec: Column, ms: Column) -> Column:
    """Seconds and milliseconds to epoch microseconds; null instead of overflowing."""
    return F.try_add(F.try_multiply(sec, F.lit(MICROS)), F.try_multiply(ms, F.lit(1000)))


def _once(spark, root, table):
    """Raw lines of ``table``, each line identity once (earliest read)."""
    return base.line_once(read_table(spark, root, table))


def _journal_once(spark, root, keep: Column):
    """Journal records that pass ``keep``, each line identity once.

    Copies of a line have equal text, so rows are filtered before the shuffle
    that removes copies.
    """
    return base.line_once(base.journal_records(read_table(spark, root, "journal_lines")).filter(keep))


# ------------------------------------------------------------------ counts

def dangerous_download_urls(spark: SparkSession, root: str) -> DataFrame:
    """Critical shell commands counted by topic and URL (null URL is a group)."""
    crit = routing.route_by_tags(base.shell_events(spark, root).filter(F.col("severity") == "critical"))
    return crit.groupBy("topic", "url").agg(F.count(F.lit(1)).alias("n"),
                                            F.countDistinct("host").alias("hosts"))


def host_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-host overview of collected activity across the three logs."""
    ev = base.event_table(spark, root)
    m = F.col("measurement")
    return ev.groupBy("host").agg(
        F.count_if(m == "bash_history").alias("shell_events"),
        F.count_if(m == "auditd_log").alias("audit_events"),
        F.count_if(m == "systemd_journald").alias("journal_events"),
        F.count_if(F.col("severity") == "critical").alias("critical"),
        F.count_if(F.col("severity") == "high").alias("high"),
        F.countDistinct("origin").alias("origins"),
        F.min("ingest_ts").alias("first_ingest"),
        F.max("ingest_ts").alias("last_ingest"),
    )


def url_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and hosts per remote host name that URLs in commands point to."""
    rows = base.shell_events(spark, root).filter(F.col("url").isNotNull())
    rows = rows.withColumn("url_host", F.lower(F.regexp_extract("url", r"://([^/:]*)", 1)))
    return rows.groupBy("url_host").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("host").alias("hosts"),
        F.count_if(F.col("event_type") == "download").alias("downloads"),
        F.min("ingest_ts").alias("first_seen"))


def top_commands_per_host(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent commands of each host (each line identity once)."""
    cmds = base.shell_records(_once(spark, root, "shell_lines"))
    counts = cmds.groupBy("host", "command").agg(F.count(F.lit(1)).alias("n"),
                                                 F.first("event_type").alias("event_type"))
    ranked = top_k(counts, ["host"], [F.col("n").desc(), F.col("command").asc()], k, salt_of=F.col("command"))
    return ranked.select("host", F.col("rank").cast("int"), "command", "n", "event_type")


def top_attacker_ips(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` source addresses with the most failed SSH logins."""
    fails = _journal_once(
        spark, root, F.col("event_type").isin("ssh_failed_login", "ssh_invalid_user") & F.col("src_ip").isNotNull())
    per_ip = fails.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("host").alias("hosts"),
        F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"))
    best = per_ip.orderBy(F.col("failures").desc(), F.col("src_ip").asc()).limit(k)
    w = Window.orderBy(F.col("failures").desc(), F.col("src_ip").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "src_ip", "failures", "hosts", "first_seen", "last_seen")


def ingest_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 per host of (read time - audit record time), seconds.

    ``percentile_approx`` keeps a fixed-size sketch per host, merged after
    the shuffle; its rank error is 1/``accuracy`` of the row count.
    """
    lines = read_table(spark, root, "audit_lines")
    pat = r"msg=audit\((\d+)\.(\d{3}):"
    sec = F.regexp_extract("value", pat, 1).try_cast("bigint")
    ms = F.regexp_extract("value", pat, 2).try_cast("bigint")
    rows = lines.filter(F.col("value").rlike(pat)).withColumn(
        "lag_s", F.try_subtract(_micros("landed_at"), _epoch_micros(sec, ms)) / F.lit(float(MICROS)))
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("host").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "host", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"), F.col("__q")[2].alias("p99"))


def distinct_attackers_hourly_approx(spark: SparkSession, root: str, exact: bool = True,
                                     rsd: float = 0.01) -> DataFrame:
    """Distinct source addresses per host and UTC hour.

    Counted by a two-stage distinct aggregation: (host, hour, address)
    triples are combined map-side, then counted.  The result is exact, which
    meets any error bound; pass ``exact=False`` to use a fixed-size
    HyperLogLog sketch (``approx_count_distinct`` with ``rsd``) instead.
    """
    j = base.journal_events(spark, root).filter(F.col("src_ip").isNotNull())
    j = j.withColumn("hour", F.date_trunc("hour", F.col("ingest_ts")))
    if not exact:
        return j.groupBy("host", "hour").agg(F.approx_count_distinct("src_ip", rsd).alias("approx_sources"))
    triples = j.select("host", "hour", "src_ip").distinct()
    return triples.groupBy("host", "hour").agg(F.count(F.lit(1)).alias("approx_sources"))


# --------------------------------------------------------------- sequences

def command_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Split each history file into sessions separated by more than ``gap_minutes`` of silence.

    Tasks merge the sessions they see before the shuffle, so a busy file arrives as
    a few long sessions, not as its commands.
    """
    cmds = base.shell_records(_once(spark, root, "shell_lines"))
    first = F.min(F.struct("ingest_ts", "line_id", "command"))
    return cmds.groupBy("host", "origin", F.session_window("ingest_ts", f"{gap_minutes} minutes")).agg(
        F.max("ingest_ts").alias("session_end"), F.count(F.lit(1)).alias("n_commands"),
        F.count_if(F.col("severity") == "critical").alias("n_critical"),
        F.count_if(F.col("event_type") == "download").alias("n_downloads"), first.alias("first")).select(
        "host", "origin", F.col("first.ingest_ts").alias("session_start"), "session_end", "n_commands", "n_critical",
        "n_downloads", F.col("first.command").alias("first_command"))


def audit_serial_gaps(spark: SparkSession, root: str, bucket_size: int = 1 << 16) -> DataFrame:
    """Gaps in audit event serials per log file: a sign of lost records."""
    ev = base.audit_events(spark, root).select(
        "host", "origin", F.col("audit_event_id").try_cast("bigint").alias("serial"))
    serials = ev.filter(F.col("serial").isNotNull()).distinct()
    keys = ["host", "origin"]
    serials = previous_value(serials, keys, "serial", F.floor(F.col("serial") / bucket_size), out="prev")
    gaps = serials.filter(F.col("serial") - F.col("prev") > 1)
    return gaps.select("host", "origin", F.col("prev").alias("after_serial"),
                       F.col("serial").alias("before_serial"),
                       (F.col("serial") - F.col("prev") - 1).alias("missing"))


def audit_record_type_counts(spark: SparkSession, root: str, baseline_hours: int = 24) -> DataFrame:
    """Hourly audit record counts per host and record type, against a trailing baseline.

    Spots a host whose audit stream goes quiet or bursts.  Each line identity
    counts once, in the UTC hour it was collected (``landed_at``): the
    question is whether records keep arriving.  ``baseline`` is the mean
    hourly count over the preceding ``baseline_hours`` hours, silent hours
    counting as zero; ``ratio`` is ``n / baseline`` (null when the baseline
    is zero); ``quiet_hours_after`` is the number of whole hours without a
    record of that type before the next hour that has one, or up to the
    latest hour of any host, so a host that never returns stands out.  Counts are combined map-side before the shuffle, so the windows
    see at most one row per key and hour, however busy a host is.
    """
    rt = audit_ops.record_type(strip(F.col("value")))
    recs = _once(spark, root, "audit_lines").select(
        "host", rt.alias("record_type"), F.date_trunc("hour", "landed_at").alias("hour"))
    counts = recs.filter(F.col("record_type").isNotNull()).groupBy("host", "record_type", "hour").agg(
        F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("__h", F.floor(_micros("hour") / F.lit(3600 * MICROS)))
    w = Window.partitionBy("host", "record_type").orderBy("__h")
    trailing = F.coalesce(F.sum("n").over(w.rangeBetween(-baseline_hours, -1)), F.lit(0))
    baseline = (trailing / F.lit(float(baseline_hours))).alias("baseline")
    end = counts.agg(F.max("__h") + 1).scalar()
    return counts.select(
        "host", "record_type", "hour", "n", baseline,
        F.when(baseline > 0, F.col("n") / baseline).alias("ratio"),
        (F.coalesce(F.lead("__h").over(w), end) - F.col("__h") - 1).alias("quiet_hours_after"))


# Audit record types that create or remove local accounts and groups.
ACCOUNT_CHANGE_TYPES = ["ADD_USER", "DEL_USER", "ADD_GROUP", "DEL_GROUP"]
# auid of a process with no login session behind it (-1 as unsigned 32 bits).
UNSET_AUID = 4294967295


def account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every account or group creation and removal seen in the audit logs.

    One row per record (each line identity once): who acted (``auid``, and
    ``login_unset`` when no login session was behind it, as for a script or
    daemon), which account id changed, through which program, and whether
    it succeeded.  Keys are matched at word starts, so ``uid=`` never feeds
    ``auid`` or ``id``.  ``event_ts`` is read from the raw epoch form of the
    header and is null on interpreted exports; ``exe`` is read only when
    quoted, as the kernel writes it.
    """
    raw = strip(F.col("value"))

    def key(name: str, value: str = "([0-9]+)") -> Column:
        return F.nullif(F.regexp_extract(raw, rf"(?:^|[^A-Za-z0-9_]){name}={value}", 1), F.lit(""))

    sec = F.regexp_extract(raw, r"msg=audit\(([0-9]+)\.([0-9]{3}):", 1).try_cast("bigint")
    ms = F.regexp_extract(raw, r"msg=audit\(([0-9]+)\.([0-9]{3}):", 2).try_cast("bigint")
    recs = read_table(spark, root, "audit_lines").withColumn("record_type", audit_ops.record_type(raw))
    recs = base.line_once(recs.filter(F.col("record_type").isin(ACCOUNT_CHANGE_TYPES)))
    auid = key("auid").try_cast("bigint")
    return recs.select(
        "line_id", "host", "origin", "record_type",
        micros_to_timestamp(_epoch_micros(sec, ms)).alias("event_ts"),
        F.nullif(F.regexp_extract(raw, r"msg=audit\([^)]*:([0-9]+)\)", 1), F.lit("")).try_cast("bigint").alias("serial"),
        auid.alias("auid"), (auid == F.lit(UNSET_AUID)).alias("login_unset"),
        key("id").try_cast("bigint").alias("account_id"),
        key("exe", '"([^"]*)"').alias("exe"), key("res", "([A-Za-z]+)").alias("result"))


def compromise_after_bruteforce(spark: SparkSession, root: str, min_failures: int = 3,
                                window_s: int = 3600) -> DataFrame:
    """Successful logins preceded by ``min_failures`` failures from the same address.

    Failures count when they fall in ``[login - window_s, login)`` on the
    same host.  Each failure is also copied into the next time bucket, so a
    range window inside (host, address, bucket) sees every failure that can
    precede a login in that bucket -- no login-by-failure pairs are formed.
    """
    j = _journal_once(spark, root,
        F.col("src_ip").isNotNull() & F.col("event_type").isin("ssh_login", "ssh_failed_login"))
    j = j.select("line_id", "host", "src_ip", "user", "event_type", F.col("ingest_ts").alias("ts"))
    bucket = F.floor(_micros("ts") / (window_s * MICROS))
    is_fail = F.col("event_type") == "ssh_failed_login"
    rows = j.withColumn("__b", F.when(is_fail, F.array(bucket, bucket + 1)).otherwise(F.array(bucket)))
    rows = rows.withColumn("__b", F.explode("__b")).withColumn("__t", _micros("ts"))
    w = (Window.partitionBy("host", "src_ip", "__b").orderBy("__t")
         .rangeBetween(-window_s * MICROS, -1))
    fail_ts = F.when(is_fail, F.col("ts"))
    rows = rows.withColumn("failures", F.count(fail_ts).over(w)).withColumn(
        "first_failure", F.min(fail_ts).over(w))
    logins = rows.filter((F.col("event_type") == "ssh_login") & (F.col("failures") >= min_failures))
    return logins.select("line_id", "host", "src_ip", "user", F.col("ts").alias("login_at"),
                         F.col("failures").cast("bigint"), "first_failure")


def session_pairing(spark: SparkSession, root: str, bucket_s: int = 3600) -> DataFrame:
    """Pair each login-session opening with its closing, per host and session id.

    An opening pairs with the next event of its (host, session id) when that
    event is a closing.  The next event is found inside ``bucket_s`` time
    buckets with the first event of the following bucket carried over, so a
    host that reuses one session id heavily is not sorted in a single task.
    """
    j = _journal_once(spark, root,
        F.col("session_id").isNotNull() & F.col("event_type").isin("session_open", "session_close"))
    j = j.select("host", "session_id", "ingest_ts", "line_id", "user", "event_type")
    j = next_row(j, ["host", "session_id"], ["ingest_ts", "line_id"], ["event_type"],
                 F.floor(_micros("ingest_ts") / F.lit(bucket_s * MICROS)), out="__next")
    opens = j.filter(F.col("event_type") == "session_open")
    closed = F.when(F.col("__next.event_type") == "session_close", F.col("__next.ingest_ts"))
    return opens.select(
        "host", "session_id", F.col("ingest_ts").alias("opened_at"), F.col("line_id").alias("open_line_id"),
        "user", closed.alias("closed_at"),
        ((_micros(closed) - _micros("ingest_ts")) / F.lit(float(MICROS))).alias("duration_s"))


# ------------------------------------------------------------------ joins

def reputation_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Journal events naming an address, enriched with the lists active then.

    The reputation table is folded into one row per address (an array of
    its listings) and joined on the address; a listing applies when
    ``listed_at <= time < expires_at``.  Each event meets one row, so hot
    addresses never multiply rows.
    """
    ev = base.journal_events(spark, root).filter(F.col("src_ip").isNotNull()).select(
        "line_id", "src_ip", "event_type", "ingest_ts")
    rep = read_table(spark, root, "ip_reputation").withColumn("ip", F.btrim("ip"))
    folded = rep.groupBy("ip").agg(F.collect_list(F.struct("list_name", "category", "score", "listed_at",
                                                           "expires_at")).alias("__lists"))
    joined = ev.join(folded, ev["src_ip"] == folded["ip"], "left")
    active = F.filter(F.coalesce(F.col("__lists"), F.array()),
                      lambda x: (x["listed_at"] <= F.col("ingest_ts")) &
                                (x["expires_at"].isNull() | (F.col("ingest_ts") < x["expires_at"])))
    joined = joined.withColumn("__active", active)
    return joined.select(
        "line_id", "src_ip", "event_type",
        F.size(F.array_distinct(F.transform("__active", lambda x: x["list_name"]))).cast("bigint").alias("n_lists"),
        F.array_max(F.filter(F.transform("__active", lambda x: x["score"]), lambda s: s.isNotNull())).alias("max_score"),
        F.array_sort(F.array_distinct(F.filter(F.transform("__active", lambda x: x["category"]),
                                               lambda c: c.isNotNull()))).alias("categories"))


def _ipv4(text: Column) -> Column:
    """A dotted quad as a number; null if it is none."""
    octets = F.transform(F.split(text, r"\."), lambda o: o.try_cast("bigint"))
    valid = text.rlike(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}\z") & F.forall(octets, lambda o: o <= 255)
    return F.when(valid, F.aggregate(octets, F.lit(0).cast("bigint"), lambda total, o: total * 256 + o))


def attack_origin_networks(spark: SparkSession, root: str) -> DataFrame:
    """Failed SSH logins per most specific known network, with its owner and country.

    Every address counts for one network: the longest prefix that holds it.  Lines are
    counted per address and host first; then each address looks up its 33 possible
    prefixes by equality, so no address is compared with every network.  Addresses in no
    network share one row of nulls.
    """
    message = F.col("message")
    kind = journal_ops.journal_kind(F.lower(message))
    lines = base.journal_envelopes(read_table(spark, root, "journal_lines"))
    lines = lines.withColumn("src_ip", first_match(message, journal_ops.SRC_IP_LENIENT))
    fails = base.line_once(lines.filter(kind.isin("ssh_failed_login", "ssh_invalid_user") & F.col("src_ip").isNotNull()))
    counts = fails.groupBy("src_ip", "host").agg(F.count(F.lit(1)).alias("n"))

    text = strip(F.col("network"))
    networks = read_table(spark, root, "ip_networks").select(
        "network", "owner", "country", _ipv4(F.substring_index(text, "/", 1)).alias("__ip"),
        F.regexp_extract(text, r"^[0-9.]+/([0-9]{1,2})\z", 1).try_cast("int").alias("length"))
    size = F.pow(F.lit(2.0), 32 - F.col("length")).cast("bigint")
    networks = networks.filter(F.col("__ip").isNotNull() & F.col("length").between(0, 32)).withColumn("prefix", F.floor(F.col("__ip") / size))
    addresses = counts.select("src_ip").distinct().withColumn("__ip", _ipv4(F.col("src_ip"))).filter("__ip is not null")
    prefixes = addresses.withColumn("length", F.explode(F.sequence(F.lit(0), F.lit(32)))).select("src_ip", "length", F.floor(F.col("__ip") / size).alias("prefix"))
    closest = F.min(F.struct((-F.col("length")).alias("__l"), "network", "owner", "country"))
    owners = prefixes.join(networks.drop("__ip"), ["length", "prefix"]).groupBy("src_ip").agg(closest.alias("__n"))
    return counts.join(owners, "src_ip", "left").groupBy("__n.network", "__n.owner", "__n.country").agg(
        F.sum("n").alias("failures"), F.countDistinct("src_ip").alias("addresses"), F.countDistinct("host").alias("hosts"))


AUDIT_EVENT_PATTERN = r"msg=audit\((\d+)\.(\d{3}):(\d+)\)"


def assemble_audit_events(records: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """One row per audit event from its records (host, file, time, serial).

    ``records`` are typed audit records carrying ``host``, ``origin`` and
    ``byte_offset``.  Per-record-type values come from the record of that
    type with the lowest byte offset; ``more`` names further columns to take
    from the system call's record.
    """
    raw = F.col("raw")
    recs = records.filter(raw.rlike(AUDIT_EVENT_PATTERN)).withColumns({
        "__sec": F.regexp_extract(raw, AUDIT_EVENT_PATTERN, 1).try_cast("bigint"),
        "__ms": F.regexp_extract(raw, AUDIT_EVENT_PATTERN, 2).try_cast("bigint"),
        "serial": F.regexp_extract(raw, AUDIT_EVENT_PATTERN, 3).try_cast("bigint"),
    })

    def pick(rtype: str, cols: list[str]) -> Column:
        is_t = F.col("event_type") == rtype
        return F.min_by(F.when(is_t, F.struct(*[F.col(c) for c in cols])), F.when(is_t, F.col("byte_offset")))

    sys_cols = ["exe", "comm", "uid", "auid", "pid", "ppid", "success", *more]
    agg = recs.groupBy("host", "origin", "__sec", "__ms", "serial").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.array_sort(F.collect_set("event_type")).alias("record_types"),
        pick("syscall", sys_cols).alias("__sys"),
        pick("cwd", ["cwd"]).alias("__cwd"),
        pick("execve", ["args"]).alias("__exe"),
        pick("path", ["path"]).alias("__path"),
    )
    event_ts = micros_to_timestamp(_epoch_micros(F.col("__sec"), F.col("__ms")))
    return agg.select(
        "host", "origin", "serial", event_ts.alias("event_ts"), "n_records", "record_types",
        *[F.col("__sys")[c].alias(c) for c in sys_cols],
        F.col("__cwd")["cwd"].alias("cwd"), F.col("__exe")["args"].alias("args"),
        F.col("__path")["path"].alias("path"))


def audit_event_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Reassemble multi-line audit events (each line identity once)."""
    records = base.audit_records(_once(spark, root, "audit_lines"))
    return assemble_audit_events(records).select(
        "host", "origin", "serial", "event_ts", "n_records", "record_types", "exe", "comm", "uid", "auid",
        "pid", "ppid", "success", "cwd", "args", "path")


def first_token(col: Column) -> Column:
    return F.regexp_extract(col, rf"^([^{WS}]*)", 1)


def shell_audit_match(spark: SparkSession, root: str, within_s: int = 300) -> DataFrame:
    """Match shell commands to audit executions of the same program on the same host.

    The match is the event nearest in time within ``within_s`` seconds (ties:
    smaller serial, then origin); no command-by-event pairs are formed.
    """
    shell = base.shell_events(spark, root).select(
        "line_id", "host", first_token(F.col("command")).alias("prog"), F.col("ingest_ts").alias("at"))
    events = audit_event_assembly(spark, root).filter(F.col("args").isNotNull()).select(
        "host", first_token(F.col("args")).alias("prog"), "serial", "origin", F.col("event_ts").alias("at"),
        F.col("event_ts").alias("executed_at"))
    rows = nearest_row(shell, events, ["host", "prog"], "at", ["serial", "origin", "executed_at"], within_s)
    return rows.filter("nearest is not null").select(
        "line_id", "host", "prog", "nearest.serial", "nearest.origin",
        ((_micros(F.col("nearest.executed_at")) - _micros("at")) / F.lit(float(MICROS))).alias("delta_seconds"))
