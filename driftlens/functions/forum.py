"""Forum column functions: numbers from dirty values, engagement and submission ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftlens.functions.text import url_host as link_host
from driftlens.functions.times import nan_to_null

POST_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"


def as_number(x: Column) -> Column:
    """A value coerced to double; text that is not a number, and NaN, become null."""
    return nan_to_null(x.try_cast("double"))


def engagement(score: Column, num_comments: Column) -> Column:
    """Score plus number of comments as a double, a missing or bad value counting as 0."""
    return F.coalesce(as_number(score), F.lit(0.0)) + F.coalesce(as_number(num_comments), F.lit(0.0))


def after_prefix(ref: Column, prefix: str) -> Column:
    """Text after ``prefix`` when ``ref`` starts with it (case-sensitive), else null."""
    return F.when(ref.startswith(prefix), F.substring(ref, len(prefix) + 1, 1 << 30))


def post_id_of_comment(parent_id: Column, link_id: Column) -> Column:
    """Submission of a comment: after ``t3_`` in the parent, else in the link, else null."""
    return F.coalesce(after_prefix(parent_id, POST_PREFIX), after_prefix(link_id, POST_PREFIX))


def is_self_post(url: Column, permalink: Column) -> Column:
    """True when a post links to its own discussion page (its URL ends with its permalink)."""
    return F.coalesce(url.endswith(permalink), F.lit(False))
