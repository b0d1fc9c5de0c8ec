"""The command line maps each program to a function that takes what it passes."""

from __future__ import annotations

import inspect

import pytest

from linework.__main__ import PROGRAMS, TEXT_CAPABLE, main


@pytest.mark.parametrize("name", sorted(PROGRAMS))
def test_program_signature_matches_its_paths(name):
    fn, n_paths = PROGRAMS[name]
    params = list(inspect.signature(fn).parameters.values())
    assert params[0].name == "spark"
    required = [p for p in params[1:] if p.default is inspect.Parameter.empty]
    assert len(required) == n_paths
    if name in TEXT_CAPABLE:
        assert "fmt" in inspect.signature(fn).parameters


def test_wrong_number_of_paths_is_refused():
    with pytest.raises(SystemExit):
        main(["flight-summary", "/only/one/path"])
