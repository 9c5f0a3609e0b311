"""Classification rules as data, compiled once into CASE expressions.

A rule table is an ordered list of ``(label, needles)``: the first label
whose needle list matches wins.  Callers may pass their own tables to any
classifier; the defaults below are the built-in rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsift.functions.text import contains_any

Rules = Sequence[tuple[str, Sequence[str]]]

# Shell command kinds, by substring of the lower-cased command; spaces matter.
SHELL_KINDS: Rules = [
    ("download", ["wget ", "curl ", "fetch ", "tftp "]),
    ("shell", ["/bin/sh", "/bin/bash", "sh -i", "bash -i"]),
    ("privilege_escalation", ["sudo ", "su ", "chmod +s", "setcap "]),
    ("persistence", ["crontab", "/etc/cron", ".ssh/authorized_keys", "systemctl enable", "@reboot"]),
    ("recon", ["whoami", "id", "uname", "hostname", "ifconfig", "ip a", "netstat", "ss ", "ps aux", "history"]),
    ("network", ["ssh ", "scp ", "nc ", "ncat ", "telnet "]),
]
SHELL_DEFAULT_KIND = "command"

# Shell severity by exact command kind.
SHELL_SEVERITY: Rules = [
    ("critical", ["download", "privilege_escalation", "persistence"]),
    ("warning", ["shell", "network"]),
]
SHELL_DEFAULT_SEVERITY = "info"

# Audit severity by exact record type.
AUDIT_SEVERITY: Rules = [
    ("high", ["EXECVE", "USER_AUTH", "USER_LOGIN", "ANOM_LOGIN_FAILURES", "ANOM_PROMISCUOUS",
              "AVC", "ADD_USER", "DEL_USER", "NETFILTER_CFG", "CONFIG_CHANGE"]),
    ("medium", ["SYSCALL", "USER_CMD", "SERVICE_START", "SERVICE_STOP", "LOGIN"]),
]
AUDIT_DEFAULT_SEVERITY = "info"

# Audit action name by exact record type; other types have no action.
AUDIT_ACTIONS: Mapping[str, str] = {
    "EXECVE": "process_execution",
    "SYSCALL": "syscall",
    "USER_AUTH": "authentication",
    "USER_LOGIN": "login",
    "LOGIN": "login",
    "USER_ACCT": "account_usage",
    "USER_CMD": "command_execution",
    "ADD_USER": "user_created",
    "DEL_USER": "user_deleted",
    "ADD_GROUP": "group_created",
    "DEL_GROUP": "group_deleted",
    "SERVICE_START": "service_started",
    "SERVICE_STOP": "service_stopped",
    "CONFIG_CHANGE": "configuration_change",
    "AVC": "selinux_denied",
    "SOCKADDR": "network_connection",
    "NETFILTER_CFG": "firewall_change",
}

# Audit record types worth keeping for security monitoring (lenient profile).
USEFUL_AUDIT_TYPES: Sequence[str] = [
    "SYSCALL", "EXECVE", "CWD", "PATH", "USER_AUTH", "USER_LOGIN", "USER_ACCT", "CRED_ACQ",
    "CRED_DISP", "ADD_USER", "DEL_USER", "ADD_GROUP", "DEL_GROUP", "SOCKADDR", "NETFILTER_CFG", "SERVICE_START",
    "SERVICE_STOP", "CONFIG_CHANGE", "AVC", "USER_CMD", "ANOM_LOGIN_FAILURES", "ANOM_PROMISCUOUS", "ANOM_ABEND", "LOGIN",
]

# Journal event kinds, by substring of the lower-cased line.
JOURNAL_KINDS: Rules = [
    ("ssh_failed_login", ["failed password"]),
    ("ssh_login", ["accepted password"]),
    ("ssh_invalid_user", ["invalid user"]),
    ("sudo_command", ["sudo"]),
    ("su_switch", ["su:"]),
    ("session_open", ["new session"]),
    ("session_close", ["removed session"]),
    ("segfault", ["segfault"]),
    ("oom_killer", ["oom", "out of memory"]),
    ("firewall", ["iptables", "ufw"]),
    ("container", ["docker", "podman"]),
    ("systemd", ["systemd"]),
]
JOURNAL_DEFAULT_KIND = "system"

# Journal severity, by substring of the lower-cased line (independent of kind).
JOURNAL_SEVERITY: Rules = [
    ("critical", ["failed", "failure", "denied", "segfault", "panic", "oom", "attack",
                  "invalid user", "authentication failure"]),
    ("warning", ["sudo", "iptables", "ufw", "firewalld", "refused"]),
]
JOURNAL_DEFAULT_SEVERITY = "info"

# Journal keywords worth keeping (lenient profile), by substring of the lower-cased line.
USEFUL_JOURNAL_KEYWORDS: Sequence[str] = [
    "ssh", "sudo", "su", "systemd", "kernel", "pam", "cron", "session", "authentication",
    "failed password", "invalid user", "accepted password", "new session", "removed session",
    "segfault", "oom", "iptables", "firewalld", "ufw", "docker", "podman",
]


def by_substring(col: Column, rules: Rules, default: str) -> Column:
    """First rule whose needles occur in ``col`` wins; ``default`` otherwise."""
    expr = None
    for label, needles in rules:
        cond = contains_any(col, list(needles))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def by_value(col: Column, rules: Rules, default: str | None) -> Column:
    """First rule whose value list contains ``col`` exactly wins."""
    expr = None
    for label, values in rules:
        cond = col.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def lookup(col: Column, table: Mapping[str, str]) -> Column:
    """Exact-key lookup in a constant map; null for keys not in it."""
    pairs = []
    for k, v in table.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col)
