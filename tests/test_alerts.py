"""Live alerts follow late logins, late commands and lines read twice. All log lines are made up for the tests."""

from logsift.streaming import jobs
from tests.tables import LINE_SCHEMA, lines, new_root, reread


def test_late_lines_correct_alerts(spark, tmp_path):
    root = new_root(tmp_path)
    journal = lines([("h", "/var/log/auth.log", s, f"sshd[1]: Accepted password for {user} from 203.0.113.{s % 7} port 1 ssh2")
                     for s, user in [(0, "root"), (1500, "root"), (3000, "ann"), (9000, "root")]])
    shell = lines([("h", origin, s, command) for s, origin, command in [
        (600, "/root/.bash_history", "wget http://x/a"), (2000, "/root/.bash_history", "crontab -e"), (2100, "/root/.bash_history", "ls"),
        (3700, "/home/ann/.bash_history", "sudo su"), (6600, "/home/ann/.bash_history", "sudo su"), (6601, "/home/ann/.bash_history", "sudo su"),
        (12600, "/root/.bash_history", "ls"), (600, "/home/root/.bash_history", "wget http://x/a")]], start_id=100)

    def arrive(new_journal, new_shell):
        for name, rows in (("linked_journal_lines", new_journal), ("linked_shell_lines", new_shell)):
            spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
        found = jobs.live_break_in_alerts(spark, root, out=f"{root}/out").collect()
        assert len({r["line_id"] for r in found}) == len(found)
        return {r["line_id"]: r["critical"] for r in found}

    assert arrive([journal[0]], shell[:3]) == {1: 2}
    # A later login of the same user takes over its command; a command read twice counts once, where it was read first.
    assert arrive([journal[1]], [reread(shell[0], 200, 1200)]) == {1: 1, 2: 1}
    assert arrive(journal[2:], shell[3:]) == {1: 1, 2: 1, 3: 2}
    # An earlier copy of the first command comes late and lies before every login; the alert is taken back.
    assert arrive([], [reread(shell[0], 300, -7200)]) == {2: 1, 3: 2}
    assert arrive([], []) == {2: 1, 3: 2}
