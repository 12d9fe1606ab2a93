"""Every job a user can call says what it returns."""

from __future__ import annotations

import inspect

import pytest

from ledgerlens.plans import jobs
from ledgerlens.streaming import jobs as stream_jobs


def _public(module):
    return [(n, f) for n, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not n.startswith("_")]


@pytest.mark.parametrize("name,fn", _public(jobs) + _public(stream_jobs))
def test_job_has_docstring(name, fn):
    assert (fn.__doc__ or "").strip(), name
