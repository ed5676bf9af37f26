"""Reading headerless flow CSV files and typing their fields."""

from __future__ import annotations

import math
import os

from flowscope.schemas import FLOW_COLUMNS
from flowscope.sources.flow_csv import clean_scoring_flows, read_flow_csv, training_set


def _line(sport="2000", total="5", var="12.5", payload="100"):
    values = {c: "0" for c in FLOW_COLUMNS}
    values.update(src_ip="10.0.0.1", dst_ip="10.0.0.2", sport=sport, dport="80", protocol="TCP",
                  total_pkts=total, var_packet_size=var, average_payload=payload)
    return ",".join(values[c] for c in FLOW_COLUMNS)


def test_read_type_and_label_flow_csv_files(spark, scratch_dir):
    from flowscope.session import local_path
    root = local_path(scratch_dir)
    os.makedirs(f"{root}/Benign_Home", exist_ok=True)
    os.makedirs(f"{root}/ember_bot", exist_ok=True)
    with open(f"{root}/Benign_Home/a.csv", "w") as out:
        out.write("\n".join([_line(), _line(var="nan"), _line(var="inf"), _line(var="")]) + "\n")
    with open(f"{root}/ember_bot/b.csv", "w") as out:
        out.write("\n".join([_line(sport="1000"), _line(total="2"), _line(var="-"),
                             _line(payload="[]")]) + "\n")
    rows = read_flow_csv(spark, scratch_dir)
    assert rows.count() == 8
    typed = {(r.path.split("/")[-2], r.var_packet_size if r.var_packet_size is None
              or not math.isnan(r.var_packet_size) else "nan", r.label, r.average_payload)
             for r in training_set(rows).collect()}
    assert ("Benign_Home", "nan", 0, 100.0) in typed
    assert ("Benign_Home", float("inf"), 0, 100.0) in typed
    assert ("Benign_Home", None, 0, 100.0) in typed
    assert ("ember_bot", None, 1, 100.0) in typed
    assert ("ember_bot", 12.5, 1, None) in typed
    clean = clean_scoring_flows(rows).collect()
    # Eligible with a numeric, non-NaN size: the plain row, the infinite one and the '[]' payload row.
    assert sorted(str(r.var_packet_size) for r in clean) == ["12.5", "12.5", "inf"]
