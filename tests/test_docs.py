"""Test that the documented query list stays in sync with the code."""

import inspect

from tallycart.queries import QUERIES
from tests.support import parse_documented_queries


def test_every_query_is_documented_with_its_summary():
    documented_summaries = {
        name: summary for name, (summary, _) in parse_documented_queries().items()
    }
    assert documented_summaries == {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
