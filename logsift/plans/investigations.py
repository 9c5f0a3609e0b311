"""What intruders did: logins, their commands and the traces these left, across the logs of a fleet.

The logs share no keys beyond the host, so their lines are matched by time:
each to its nearest counterpart, or to all within a few minutes.  Matching
works in time buckets, so a busy host is spread over many tasks, and rows are
filtered before the shuffle that removes lines read twice (copies of a line
have equal text).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.functions.components import connected_components
from logsift.functions.sequences import common_sequences
from logsift.functions.text import WS, first_match, strip
from logsift.functions.windows import nearest_row, rows_around
from logsift.operators import audit, shell
from logsift.operators.indicators import clean_indicators, find_indicators
from logsift.plans import base
from logsift.plans.reports import ACCOUNT_CHANGE_TYPES, assemble_audit_events
from logsift.session import stored
from logsift.sources.tables import read_table

ACCEPTED_LOGIN = rf"Accepted [^{WS}]+ for ([^{WS}]+) from ([^{WS}]+)"
ADDRESS = r"(?<![0-9.])([0-9]+(?:\.[0-9]+){3})(?![0-9.])"
DAY = 86_400
MATCH_SECONDS = 300


def _commands(spark: SparkSession, root: str, table: str, keep: Column | None = None) -> DataFrame:
    """Shell commands that pass ``keep``, each line once: line_id, host, command, landed_at."""
    commands = base.shell_records(read_table(spark, root, table))
    commands = commands if keep is None else commands.where(keep)
    return base.line_once(commands).select("line_id", "host", "command", "landed_at")


def _accepted_logins(spark: SparkSession, root: str) -> DataFrame:
    """Accepted SSH logins of the journal, each line once, with their user and source address."""
    value = F.col("value")
    lines = read_table(spark, root, "linked_journal_lines").where(value.rlike(ACCEPTED_LOGIN))
    return base.line_once(lines).withColumns(
        {"user": F.regexp_extract(value, ACCEPTED_LOGIN, 1), "src_ip": F.regexp_extract(value, ACCEPTED_LOGIN, 2)})


def _executions(spark: SparkSession, root: str) -> DataFrame:
    """Audit events that ran a program: host, origin, serial, ses, args and their time ``at``."""
    lines = read_table(spark, root, "linked_audit_lines").where(audit.record_type(F.col("value")).isin("SYSCALL", "EXECVE"))
    records = base.audit_records(base.line_once(lines))
    events = assemble_audit_events(records.withColumn("ses", audit.anchored_number(F.col("raw"), "ses")), ["ses"])
    return events.where("args is not null").select("host", "origin", "serial", "ses", "args", F.col("event_ts").alias("at"))


# ------------------------------------------------------------ audit records

def callback_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Which remote addresses and ports do programs contact?

    Reads the socket addresses of audit records: control servers and further
    victims show as addresses that many hosts contact.  Other address families
    and values cut short are left out.
    """
    value = F.col("value")
    saddr = F.lower(F.regexp_extract(value, r"saddr=([0-9A-Fa-f]*)", 1))
    records = read_table(spark, root, "audit_lines").where(audit.record_type(value) == "SOCKADDR").withColumn("saddr", saddr)
    records = base.line_once(records.where(F.col("saddr").rlike("^(0200.{12}|0a00.{44})")))

    def number(start: int, digits: int) -> Column:
        return F.conv(F.substring("saddr", start, digits), 16, 10)

    v4 = F.concat_ws(".", *[number(start, 2) for start in (9, 11, 13, 15)])
    v6 = F.concat_ws(":", *[F.substring("saddr", start, 4) for start in range(17, 49, 4)])
    records = records.select(
        "host", F.when(F.col("saddr").startswith("0200"), v4).otherwise(v6).alias("address"), number(5, 4).cast("int").alias("port"),
        F.coalesce(audit.record_time(value), audit.interpreted_time(value), "landed_at").alias("at"))
    return records.groupBy("address", "port").agg(
        F.count(F.lit(1)).alias("connections"), F.countDistinct("host").alias("hosts"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))


def account_changes_with_commands(spark: SparkSession, root: str) -> DataFrame:
    """Added and deleted accounts and groups, each with the shell command nearest in time on its host.

    ``seconds`` is negative if the command came first.  Changes on hosts without
    commands stay, with nulls.
    """
    value = strip(F.col("value"))
    kind = audit.record_type(value)
    changes = base.line_once(read_table(spark, root, "audit_lines").where(kind.isin(ACCOUNT_CHANGE_TYPES))).select(
        "line_id", "host", F.lower(kind).alias("event_type"),
        F.coalesce(audit.record_time(value), audit.interpreted_time(value), "landed_at").alias("at"), audit.anchored_number(value, "auid").alias("auid"))
    commands = _commands(spark, root, "shell_lines", ~F.col("command").startswith("#")).withColumn("at", F.col("landed_at"))
    rows = nearest_row(changes, commands, ["host"], "at", ["landed_at", "line_id", "command"], bucket_seconds=DAY)
    return rows.select(
        "line_id", "host", "event_type", F.col("at").alias("changed_at"), "auid", F.col("nearest.line_id").alias("command_line_id"),
        "nearest.command", ((F.unix_micros("nearest.landed_at") - F.unix_micros("at")) / F.lit(1e6)).alias("seconds"))


# ----------------------------------------------------------------- sessions

def _sessions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """SSH logins with their user and source address, and every program run with its session.

    Audit login records number the sessions; the journal names user and address.
    The two share the process id of the SSH daemon, which hosts reuse over time,
    so the accepted login nearest in time counts, at most three days away.
    Session numbers restart with a host: a program belongs to the latest login
    of its number.
    """
    value = F.col("value")
    records = read_table(spark, root, "linked_audit_lines").where((audit.record_type(value) == "LOGIN") & audit.record_time(value).isNotNull())
    sessions = base.line_once(records).select(
        "line_id", "host", audit.anchored_number(value, "ses").alias("ses"), audit.record_time(value).alias("at"),
        audit.anchored_number(value, "pid").cast("string").alias("pid"))

    daemons = F.array_distinct(F.regexp_extract_all("value", F.lit(r"sshd\[(\d+)\]:"), F.lit(1)))
    logins = _accepted_logins(spark, root).select("line_id", "host", "user", "src_ip", F.explode(daemons).alias("pid"), F.col("landed_at").alias("at"))
    known = nearest_row(sessions, logins, ["host", "pid"], "at", ["line_id", "user", "src_ip"], 3 * DAY, bucket_seconds=DAY)

    ran = rows_around(_executions(spark, root), sessions, ["host", "ses"], "at", ["line_id"], DAY).where("earlier is not null")
    known = known.where("nearest is not null").select("line_id", "host", "ses", F.col("at").alias("login_at"), "nearest.user", "nearest.src_ip")
    return known, ran.select(F.col("earlier.line_id").alias("line_id"), "at", "serial", "origin", "args")


def intrusion_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Who logged in over SSH, from where, and which programs did that very session run?"""
    sessions, ran = _sessions(spark, root)
    ran = ran.groupBy("line_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "serial", "origin", "args"))).alias("ran"), F.max("at").alias("last_at"))
    commands = F.coalesce(F.col("ran.args"), F.array().cast("array<string>"))
    return sessions.join(ran, "line_id", "left").select(
        *sessions.columns, F.size(commands).cast("bigint").alias("n_commands"), commands.alias("commands"), "last_at")


def attack_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Attacking addresses that belong together, because their sessions fetched the same URLs.

    Addresses are linked through URLs, directly or through a chain of others.  The
    fleet's own addresses are no attackers; addresses that fetched nothing take no part.
    """
    own = read_table(spark, root, "host_addresses").select(F.col("address").alias("src_ip"))
    urls = F.array_compact(F.transform("commands", lambda c: first_match(c, shell.URL_PATTERN)))
    sessions = stored(intrusion_sessions(spark, root).join(own, "src_ip", "left_anti").select("src_ip", "host", "login_at", urls.alias("urls")), "sessions")
    fetched = sessions.select(F.col("src_ip").alias("address"), F.explode("urls").alias("url")).distinct()
    # Addresses and URLs are nodes of one graph; a first letter keeps them apart.
    nodes = connected_components(fetched.select(F.concat(F.lit("a"), "address").alias("a"), F.concat(F.lit("u"), "url").alias("u")), "a", "u")
    name, is_url = F.substr("node", F.lit(2)), F.col("node").startswith("u")
    members = nodes.groupBy("component").agg(
        F.array_sort(F.collect_set(F.when(~is_url, name))).alias("addresses"), F.array_sort(F.collect_set(F.when(is_url, name))).alias("urls"))
    totals = sessions.join(nodes.where(~is_url).select(name.alias("src_ip"), "component"), "src_ip").groupBy("component").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("host").alias("hosts"), F.min("login_at").alias("first_login"), F.max("login_at").alias("last_login"))
    return members.join(totals, "component").select(
        F.col("addresses")[0].alias("campaign"), "addresses", "urls", "sessions", "hosts", "first_login", "last_login")


def attack_playbooks(spark: SparkSession, root: str, min_sessions: int = 5, min_percent: int = 2) -> DataFrame:
    """Attackers' common playbooks: programs that many login sessions run in the same order, whatever else they run.

    A playbook that only ever occurs as a piece of a longer one is left out.
    """
    program = F.transform("commands", lambda c: F.substring_index(F.regexp_extract(c, f"[^{WS}]+", 0), "/", -1))
    sessions = intrusion_sessions(spark, root).select("host", "src_ip", F.filter(program, lambda p: p != "").alias("programs"))
    sessions = stored(sessions.where(F.size("programs") > 0), "playbook-sessions")
    common = max(min_sessions, -(-sessions.count() * min_percent // 100))
    found = common_sequences(sessions, "programs", common).where(F.size("sequence") > 1)
    return found.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("sessions"), F.countDistinct("host").alias("hosts"), F.countDistinct("src_ip").alias("sources")).select(
        F.array_join("sequence", " ").alias("playbook"), F.size("sequence").cast("bigint").alias("steps"), "sessions", "hosts", "sources")


def _owners(rows: DataFrame, owners: DataFrame, address: str, at: str, owner: str) -> DataFrame:
    """Add ``owner``: each host that has ``address`` at the time ``at``; rows without one go."""
    owners = owners.select(F.col("host").alias(owner), F.col("address").alias("__address"), "valid_from", "valid_to")
    held = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return rows.join(owners, (F.col(address) == F.col("__address")) & held).drop("__address", "valid_from", "valid_to")


def lateral_movement(spark: SparkSession, root: str) -> DataFrame:
    """Movement inside the fleet: ssh and scp commands to another host, with the login they led to.

    A login counts if it came from the command's host within five minutes; the
    nearest is taken.  Commands without one stay, with nulls.
    """
    owners = read_table(spark, root, "host_addresses")
    addresses = F.array_distinct(F.regexp_extract_all("command", F.lit(ADDRESS), F.lit(1)))
    commands = _commands(spark, root, "linked_shell_lines", F.col("command").rlike(rf"^(ssh|scp)([{WS}]|\z)"))
    commands = _owners(commands.withColumn("address", F.explode(addresses)), owners, "address", "landed_at", "target_host")
    commands = commands.where("host != target_host").select(
        "line_id", F.col("host").alias("source_host"), "target_host", "command", F.col("landed_at").alias("at")).distinct()
    logins = _owners(_accepted_logins(spark, root), owners, "src_ip", "landed_at", "source_host").select(
        "source_host", F.col("host").alias("target_host"), "line_id", "user", "landed_at", F.col("landed_at").alias("at"))
    rows = nearest_row(commands, logins, ["source_host", "target_host"], "at", ["line_id", "user", "landed_at"], MATCH_SECONDS)
    return rows.select(
        "line_id", "source_host", "target_host", "command", F.col("at").alias("command_at"), F.col("nearest.line_id").alias("login_line_id"),
        F.col("nearest.user").alias("login_user"), F.col("nearest.landed_at").alias("login_at"))


def session_parents(sessions: DataFrame, ran: DataFrame, owners: DataFrame) -> DataFrame:
    """``(line_id, parent_line_id)``: the session that each login was made from, if one is known.

    That session began earlier, on the host that the login came from, and ran ssh or scp to the
    new host within five minutes of the login; the command nearest in time decides.
    """
    span = MATCH_SECONDS * 1_000_000
    bucket = F.floor(F.unix_micros("at") / F.lit(span))
    hops = ran.where(F.col("args").rlike(rf"^(ssh|scp)([{WS}]|\z)")).withColumn("address", F.explode(F.array_distinct(F.regexp_extract_all("args", F.lit(ADDRESS), F.lit(1)))))
    hops = _owners(hops, owners, "address", "at", "target_host").join(
        sessions.select("line_id", F.col("host").alias("source_host"), F.col("login_at").alias("began_at")), "line_id")
    hops = hops.select(F.col("line_id").alias("parent_line_id"), "source_host", "target_host", "began_at", "serial", F.col("at").alias("ran_at"), bucket.alias("bucket"))
    logins = _owners(sessions.withColumn("at", F.col("login_at")), owners, "src_ip", "at", "source_host")
    logins = logins.select("line_id", "source_host", F.col("host").alias("target_host"), "at", F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"))
    apart = F.abs(F.unix_micros("at") - F.unix_micros("ran_at"))
    pairs = logins.join(hops, ["source_host", "target_host", "bucket"]).where((apart <= span) & (F.col("began_at") < F.col("at")))
    return pairs.groupBy("line_id").agg(F.min(F.struct(apart.alias("apart"), "serial", "parent_line_id"))["parent_line_id"].alias("parent_line_id"))


def follow_parents(sessions: DataFrame) -> DataFrame:
    """Add ``entry_line_id``, ``hops`` and ``path`` to sessions with a ``host`` and a ``parent_line_id`` or null.

    Each round doubles the distance that every session has been followed back; those that have
    reached their entry are set aside.
    """
    parent = F.col("parent_line_id")
    state = sessions.select(
        "line_id", parent.alias("up"), F.coalesce(parent, "line_id").alias("entry_line_id"), parent.isNotNull().cast("bigint").alias("hops"), F.array("host").alias("path"))
    state = stored(state, "session-chains")
    while not (open_ := state.where("up is not null")).isEmpty():
        above = state.select(F.col("line_id").alias("up"), F.col("up").alias("next"), F.col("entry_line_id").alias("entry"), F.col("hops").alias("more"), F.col("path").alias("before"))
        further = open_.join(above, "up").select(
            "line_id", F.col("next").alias("up"), F.col("entry").alias("entry_line_id"), (F.col("hops") + F.col("more")).alias("hops"), F.concat("before", "path").alias("path"))
        state = stored(state.where("up is null").unionByName(further), "session-chains")
    return sessions.join(state.drop("up"), "line_id")


def intruder_reach(spark: SparkSession, root: str) -> DataFrame:
    """How far did each intruder get: every session with the chain of hosts back to where it entered the fleet."""
    sessions, ran = _sessions(spark, root)
    sessions = stored(sessions, "intruder_reach-sessions")
    parents = session_parents(sessions, ran, read_table(spark, root, "host_addresses"))
    known = stored(sessions.join(parents, "line_id", "left"), "intruder_reach-parents")
    entries = sessions.select(F.col("line_id").alias("entry_line_id"), F.col("src_ip").alias("entry_src_ip"))
    return follow_parents(known.drop("src_ip")).join(entries, "entry_line_id").select(
        "line_id", "host", "login_at", "parent_line_id", "entry_line_id", "entry_src_ip", "hops", "path")


# ------------------------------------------------------- traces of commands

def _statements(commands: DataFrame) -> DataFrame:
    """The statements of each command line, numbered from 1, with their words."""
    parts = F.filter(F.transform(F.split("command", r";|&&|\|\|?"), strip), lambda s: s != "")
    rows = commands.select("line_id", "host", "landed_at", F.posexplode(parts).alias("position", "text"))
    return rows.withColumns({"statement": F.col("position").cast("bigint") + 1, "words": F.split("text", f"[{WS}]+")})


def download_then_execute(spark: SparkSession, root: str, within_seconds: int = 600) -> DataFrame:
    """Downloads that were put to use: the file was made executable or run within minutes.

    One row per download and use.  ``serial`` is the audit event of the use, if one
    with the same arguments lies within five minutes.
    """
    def last_part(path: Column) -> Column:
        return F.substring_index(path, "/", -1)

    text, words = F.col("text"), F.col("words")
    statements = _statements(_commands(spark, root, "linked_shell_lines"))
    place = F.struct("landed_at", "line_id", "statement")
    bucket = F.floor(F.unix_micros("landed_at") / F.lit(within_seconds * 1_000_000))

    url = first_match(text, shell.URL_PATTERN)
    target = F.coalesce(first_match(text, rf"(?:^|[{WS}])-[oO][{WS}]+([^{WS}]+)"), url)
    downloads = statements.where((shell.command_kind(text) == "download") & url.isNotNull()).select(
        "host", url.alias("url"), last_part(F.regexp_extract(target, "^[^?#]*", 0)).alias("file"), place.alias("download"),
        F.explode(F.array(bucket, bucket + 1)).alias("bucket")).where("file != ''")

    program = F.when(words[0].isin("sh", "bash"), F.array(words[0], F.get(words, 1))).otherwise(F.array(words[0]))
    made_executable = text.startswith("chmod") & text.contains("+x")
    files = F.array_distinct(F.transform(F.when(made_executable, words).otherwise(program), last_part))
    uses = statements.select(
        "host", F.explode(files).alias("file"), place.alias("used"), bucket.alias("bucket"), F.array_join("words", " ").alias("args"),
        F.when(made_executable, "chmod").otherwise("execute").alias("use"))

    elapsed = F.unix_micros("used.landed_at") - F.unix_micros("download.landed_at")
    pairs = downloads.join(uses, ["host", "file", "bucket"]).where((F.col("used") > F.col("download")) & (elapsed <= within_seconds * 1_000_000))
    pairs = nearest_row(pairs.withColumn("at", F.col("used.landed_at")), _executions(spark, root), ["host", "args"], "at", ["serial"], MATCH_SECONDS)
    return pairs.select(
        "download.line_id", "download.statement", F.col("used.line_id").alias("use_line_id"), F.col("used.statement").alias("use_statement"),
        "host", "url", "file", "use", F.col("download.landed_at").alias("downloaded_at"), F.col("at").alias("used_at"), "nearest.serial")


def persistence_changes(spark: SparkSession, root: str) -> DataFrame:
    """How intruders made themselves permanent, with the files that changed within five minutes.

    One row per command and mechanism: scheduled jobs, SSH keys, or system services.
    """
    def present(**found: Column) -> Column:
        return F.array_compact(F.array(*[F.when(condition, name) for name, condition in found.items()]))

    text, path = F.lower("command"), F.col("path")
    by_command = present(cron=text.contains("crontab") | text.contains("/etc/cron"), authorized_keys=text.contains("authorized_keys"),
                         systemd=text.contains("systemctl enable"))
    by_path = present(cron=path.startswith("/var/spool/cron/") | path.startswith("/etc/cron"), authorized_keys=path.endswith("/authorized_keys"),
                      systemd=path.startswith("/etc/systemd/system/"))
    commands = _commands(spark, root, "linked_shell_lines", F.size(by_command) > 0).select(
        "host", F.explode(by_command).alias("mechanism"), F.col("landed_at").alias("at"), "line_id", "command")
    records = base.audit_records(read_table(spark, root, "linked_audit_lines")).withColumn("at", audit.record_time(F.col("raw")))
    records = records.where((F.col("event_type") == "path") & F.col("at").isNotNull() & (F.size(by_path) > 0))
    records = base.line_once(records).select("host", F.explode(by_path).alias("mechanism"), "at", "path")

    # Records also go to the neighbouring time buckets, so each command's bucket holds all it needs.
    span = MATCH_SECONDS * 1_000_000
    bucket = F.floor(F.unix_micros("at") / F.lit(span))
    rows = commands.withColumn("bucket", bucket).unionByName(
        records.withColumn("bucket", F.explode(F.array(bucket - 1, bucket, bucket + 1))), allowMissingColumns=True)
    near = Window.partitionBy("host", "mechanism", "bucket").orderBy("micros").rangeBetween(-span, span)
    rows = rows.withColumn("micros", F.unix_micros("at")).withColumns({
        "records": F.count("path").over(near), "paths": F.array_sort(F.collect_set("path").over(near)),
        "first_touched": F.min(F.when(path.isNotNull(), F.col("at"))).over(near)})
    return rows.where("line_id is not null").select(
        "line_id", "mechanism", "host", "command", F.col("at").alias("command_at"), "records", "paths", "first_touched")


# ------------------------------------------------------------- threat hunting

def indicator_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Which known bad addresses, download hosts and attack commands occur anywhere in the merged stream?"""
    commands = base.shell_records(read_table(spark, root, "linked_shell_lines"))
    url_host = F.regexp_extract("url", r"://([^/:]*)", 1)
    known = [
        read_table(spark, root, "ip_reputation").select(strip(F.col("ip")).alias("indicator")),
        commands.where(url_host.contains(".")).select(strip(url_host).alias("indicator")),
        commands.where("severity = 'critical'").select(strip(F.col("command")).alias("indicator"))]
    known = stored(clean_indicators(reduce(DataFrame.unionByName, known)), "indicators")
    found = find_indicators(read_table(spark, root, "envelopes").select("host", "enqueued_at", "message"), "message", known)
    by_host = found.groupBy("indicator", "host").agg(
        F.count(F.lit(1)).alias("envelopes"), F.min("enqueued_at").alias("first_at"), F.max("enqueued_at").alias("last_at"))
    return by_host.groupBy("indicator").agg(
        F.sum("envelopes").alias("envelopes"), F.count("host").alias("hosts"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
