"""Reference SQL for the plans, in DuckDB's dialect.

Each ``<query>.sql`` file beside the plan modules states what the query of
that name returns, written independently of the Spark code: one table per round
for the iterative algorithms, recursive closure for propagation.  Tests run
the SQL over the same Parquet tables (registered as views by table name)
and compare the results with the Spark queries.

Lines between ``-- for i in 1..11`` and ``-- end`` are repeated for each value;
``{i}`` stands for the value and ``{i-1}`` for the one before.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).resolve().parent

# Queries that return the same rows as another one, by another way.
SAME_RESULT = {
    "article_ingest_job": "article_vertices",
    "article_link_analysis_job": "rank_distribution_stats",
    "link_ingest_job": "link_graph_edges",
    "pregel": "propagate_max",
    "shortest_cost_report_job": "cost_report",
    "shortest_route_report_job": "path_report",
}

_LOOP = re.compile(r"^-- for i in (\d+)\.\.(\d+)\n(.*?)^-- end\n",
                   re.MULTILINE | re.DOTALL)


def repeat_rounds(sql: str) -> str:
    """Write out the repeated lines of a reference query."""
    def rounds(loop: re.Match) -> str:
        first, last, body = int(loop[1]), int(loop[2]), loop[3]
        return "".join(
            re.sub(r"\{i([+-]\d+)?\}", lambda m: str(i + int(m[1] or 0)), body)
            for i in range(first, last + 1))
    return _LOOP.sub(rounds, sql)


def load_oracles() -> dict[str, str]:
    """Map of query name to its reference SQL."""
    found = {p.stem: repeat_rounds(p.read_text())
             for p in sorted(HERE.glob("*.sql"))}
    return found | {name: found[same] for name, same in SAME_RESULT.items()}
