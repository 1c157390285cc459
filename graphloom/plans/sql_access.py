"""The line rules and graph queries for people who write SQL.

``register_line_rules`` adds functions to the session's catalogue that can be called
on any text column::

    SELECT link_line_src(line), link_line_dst(line) FROM mail
    WHERE link_line_verdict(line) = 'valid'

``register_queries`` offers results of the library as views, each under its name.
"""

from __future__ import annotations

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from graphloom.functions.text import (
    BLANK_LINE, NON_WS, ONE_FIELD_LINE, TWO_FIELD_LINE, TWO_FIELDS, WS_CLASS)
from graphloom.plans import articles, social, weighted

# An id, whitespace and a title that keeps its inner whitespace (groups 1 and 2).
_ID_AND_TITLE = (f"(?s)^{WS_CLASS}*({NON_WS}+){WS_CLASS}+"
                 f"({NON_WS}(.*{NON_WS})?){WS_CLASS}*\\z")
_VERDICT = (f"CASE WHEN line IS NULL THEN NULL "
            f"WHEN line RLIKE r'{BLANK_LINE}' THEN 'blank' "
            f"WHEN line RLIKE r'{ONE_FIELD_LINE}' THEN 'one_field' ")


def _field(pattern: str, group: int) -> str:
    return (f"CASE WHEN line RLIKE r'{pattern}' "
            f"THEN regexp_extract(line, r'{pattern}', {group}) END")


# Function name -> SQL expression over its argument ``line``.
LINE_RULES = {
    "article_line_verdict": f"{_VERDICT} ELSE 'valid' END",
    "article_line_id": _field(_ID_AND_TITLE, 1),
    "article_line_name": _field(_ID_AND_TITLE, 2),
    "link_line_verdict": (f"{_VERDICT} WHEN line RLIKE r'{TWO_FIELD_LINE}' "
                          "THEN 'valid' ELSE 'extra_fields' END"),
    "link_line_src": _field(TWO_FIELDS, 1),
    "link_line_dst": _field(TWO_FIELDS, 2),
}


def register_line_rules(spark: SparkSession) -> list[str]:
    """Add the line rules to the session as SQL functions; returns their names."""
    for name, rule in LINE_RULES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(line STRING) "
                  f"RETURNS STRING RETURN {rule}")
    return list(LINE_RULES)


def register_queries(spark: SparkSession, folder: str, *names: str,
                     modules: tuple[ModuleType, ...] = (articles, weighted, social)
                     ) -> None:
    """Offer the named queries over ``folder`` as temporary views.

    A query that runs a loop, such as a ranking, runs it now; all others run when
    the view is read.
    """
    for name in names:
        found = [getattr(m, name) for m in modules if hasattr(m, name)]
        if not found:
            raise ValueError(f"no query is called {name!r}")
        found[0](spark, folder).createOrReplaceTempView(name)


def sql_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict and fields of every article and link line, worked out in SQL."""
    register_line_rules(spark)
    return spark.sql(
        """
        SELECT 'article' AS kind, line_id, article_line_verdict(line) AS verdict,
               article_line_id(line) AS first, article_line_name(line) AS second
        FROM {articles}
        UNION ALL
        SELECT 'link', line_id, link_line_verdict(line),
               link_line_src(line), link_line_dst(line)
        FROM {links}
        """,
        articles=articles.article_lines(spark, folder),
        links=articles.link_lines(spark, folder))
