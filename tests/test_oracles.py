"""Compare jobs with their DuckDB statements over the same Parquet tables."""

import os

import duckdb
import pytest

from netweave.plans import audit_jobs, document_jobs, inventory_jobs
from netweave.operators import audit_sql as Q
from netweave.operators.extract import EXTRACT_INTERFACES_SQL
from netweave.sources.configs import READ_DEVICE_CONFIGS_SQL
from netweave.sources.intent import ATTACH_DOCUMENTS_SQL, READ_SECTION_DOCUMENTS_SQL
from netweave.sources.inventory import HOSTS_WITH_SECTION_SQL, RESOLVE_HOST_ATTRIBUTES_SQL

from .conftest import rows_of

CASES = [
    (inventory_jobs.hosts_with_section, HOSTS_WITH_SECTION_SQL),
    (inventory_jobs.resolve_host_attributes, RESOLVE_HOST_ATTRIBUTES_SQL),
    (document_jobs.read_section_documents, READ_SECTION_DOCUMENTS_SQL),
    (document_jobs.attach_documents, ATTACH_DOCUMENTS_SQL),
    (audit_jobs.read_device_configs, READ_DEVICE_CONFIGS_SQL),
    (audit_jobs.extract_interfaces, EXTRACT_INTERFACES_SQL),
    (audit_jobs.interfaces_of_type, Q.INTERFACES_OF_TYPE_SQL),
    (audit_jobs.active_up_interfaces, Q.ACTIVE_UP_INTERFACES_SQL),
    (audit_jobs.interfaces_within_supernet, Q.INTERFACES_WITHIN_SUPERNET_SQL),
    (audit_jobs.interfaces_with_mtu, Q.INTERFACES_WITH_MTU_SQL),
    (audit_jobs.single_prefix_interfaces, Q.SINGLE_PREFIX_INTERFACES_SQL),
    (audit_jobs.multi_prefix_interfaces, Q.MULTI_PREFIX_INTERFACES_SQL),
    (audit_jobs.public_address_interfaces, Q.PUBLIC_ADDRESS_INTERFACES_SQL),
    (audit_jobs.design_violations_default, Q.DESIGN_VIOLATIONS_DEFAULT_SQL),
    (audit_jobs.l3_analysis, Q.L3_ANALYSIS_SQL),
    (audit_jobs.one_public_address, Q.ONE_PUBLIC_ADDRESS_SQL),
    (audit_jobs.one_public_address_by_node, Q.ONE_PUBLIC_ADDRESS_BY_NODE_SQL),
    (audit_jobs.design_violations_per_snapshot, Q.DESIGN_VIOLATIONS_PER_SNAPSHOT_SQL),
    (audit_jobs.shared_interface_addresses, Q.SHARED_INTERFACE_ADDRESSES_SQL),
    (audit_jobs.store_config_snapshots, Q.STORE_CONFIG_SNAPSHOTS_SQL),
]


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("devices", "group_attrs", "default_attrs", "intent_files", "device_configs"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql):
    base = os.path.join(data_dir, folder)
    got = job(spark, base)
    expected = _duck(base, sql)
    cols = list(expected.columns)
    assert cols == got.columns
    exp_rows = sorted(tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False))
    got_rows = sorted(tuple(_norm(v) for v in r) for r in got.toPandas()[cols].itertuples(index=False))
    assert got_rows == exp_rows
    assert rows_of is not None


def _norm(v):
    import numpy as np
    import pandas as pd

    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_norm(x) for x in v])
    if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT:
        return "None"
    if isinstance(v, pd.Timestamp):
        return str(v.tz_localize(None) if v.tzinfo else v)
    return str(v)
