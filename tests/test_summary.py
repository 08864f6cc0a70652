"""The monthly summary document: shape and the invariants that hold between its charts."""

import json

import pytest

from reachlens.plans import report


@pytest.fixture(scope="module")
def documents(spark, sf001):
    rows = report.monthly_summary(spark, sf001).collect()
    assert rows
    return [(r["request_id"], r["month_id"], json.loads(r["summary"])) for r in rows]


def _check_block(block):
    assert block["total_clientes"] == block["acionados"] + block["sem_acionamento"]
    assert [b["id"] for b in block["atraso"]] == list(range(9))
    assert sum(b["total"] for b in block["atraso"]) == block["total_clientes"]
    assert sum(b["total"] for b in block["valor"]) == block["total_clientes"]
    assert all(b["total"] > 0 for b in block["valor"])
    assert len(block["matrix"]) == 9 and all(len(row) == 8 for row in block["matrix"])
    assert sum(cell[1] for row in block["matrix"] for cell in row) == block["total_clientes"]
    assert [f["n"] for f in block["freq"]] == ["0", "1", "2", "3", "4", "5", "6+"]
    assert sum(f["v"] for f in block["freq"]) == block["total_clientes"]
    assert block["freq"][0]["v"] == block["sem_acionamento"]
    assert block["total_acionamentos"] == sum(d["digital"] + d["tel"] for d in block["volume"])
    assert block["total_tel"] == sum(d["tel"] for d in block["volume"])
    assert block["max_nao"] == max(1, max(b["nao"] for b in block["atraso"]))
    assert block["com_promessa"] <= block["acionados"]
    values = [m["value"] for m in block["motivos"]]
    assert values == sorted(values, reverse=True)


def test_every_scope_block_keeps_the_invariants(documents):
    for _, _, doc in documents:
        _check_block(doc)
        for block in doc["by_assessoria"].values():
            _check_block(block)


def test_agency_blocks_partition_the_accounts(documents):
    for _, _, doc in documents:
        blocks = doc["by_assessoria"]
        if blocks:
            assert sorted(blocks, key=int) == [str(i) for i in range(len(doc["assessoria_list"]))]
            assert sum(b["total_clientes"] for b in blocks.values()) == doc["total_clientes"]


def test_labels_and_stamp(documents):
    for _, _, doc in documents:
        assert len(doc["fa_labels"]) == 9 and len(doc["fv_labels"]) == 8
        assert doc["mes_label"] and doc["periodo"]
        assert len(doc["atualizado_em"]) == len("dd/MM/yyyy HH:mm")
