"""Runs that write their outputs, and values at the edges of what documents can hold."""

from netweave.functions.yamldoc import decode_text, well_formed
from netweave.plans import audit_jobs, check_jobs, inventory_jobs, lint_jobs
from tests.conftest import rows_of


def test_written_outputs_equal_the_direct_results(spark, sf001):
    pairs = [
        (check_jobs.written_interfaces_check, check_jobs.check_interfaces_run),
        (audit_jobs.written_l3_analysis, audit_jobs.l3_analysis),
        (audit_jobs.written_snapshots, audit_jobs.store_config_snapshots),
        (lint_jobs.written_lint, lint_jobs.lint_yaml),
        (inventory_jobs.written_inventory, inventory_jobs.load_inventory),
    ]
    for written, direct in pairs:
        one, two = written(spark, sf001), direct(spark, sf001)
        assert one.columns == two.columns and rows_of(one) == rows_of(two), written.__name__


def test_streams_of_documents_are_valid_yaml():
    # Made-up texts.
    assert well_formed("---\na: 1\n---\nb: 2\n") and decode_text("---\na: 1\n---\nb: 2\n")[0] == "invalid"
    assert not well_formed("---\na: 1\n---\nb: [2\n") and well_formed("") and not well_formed(None)


def test_wide_integers_are_carried_exactly():
    assert decode_text(f"a: {2 ** 128}\n") == ("ok", f'{{"a":"{2 ** 128}"}}')
    assert decode_text("a: 99\n") == ("ok", '{"a":99}')
