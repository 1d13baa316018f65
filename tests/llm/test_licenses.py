import random
import re

import pytest

from specimenflow.llm import queries
from specimenflow.llm.license_texts import TEMPLATES
from specimenflow.llm.licenses import ScanSettings, scan_licenses
from tests.compare import get_executed_plan, records, read_table_records
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

BSD = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: 1. Redistributions of source code must
    retain the above copyright notice, this list of conditions and the following disclaimer. 2.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
    "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
    WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
    CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF
    THE POSSIBILITY OF SUCH DAMAGE."""
THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written
    permission."""
GNU = """This {} is free software: you can redistribute it and/or modify it under the terms of the
    GNU {} Public License as published by the Free Software Foundation, either version {} of the
    License, or (at your option) any later version."""


def shingles(text):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(tokens, tokens[1:], tokens[2:]))


TEMPLATE_SHINGLES = [(name, shingles(template)) for name, template in TEMPLATES]


def brute_force_best_match(text):
    doc_shingles, best_scores = shingles(text), {}
    candidates = [
        (name, template)
        for name, template in TEMPLATE_SHINGLES
        if len(template & doc_shingles) / len(template) >= 0.8
    ]
    for name, template in candidates:
        containment = len(template & doc_shingles) / len(template)
        has_better_match = any(
            len(other & doc_shingles) - len(other - doc_shingles)
            > len(template & doc_shingles) - len(template - doc_shingles)
            for other_name, other in candidates
            if other_name != name
            and len(template & other) / max(len(template), len(other)) >= 0.8
        )
        if containment == 1 or not has_better_match:
            best_scores[name] = max(containment, best_scores.get(name, 0))
    return best_scores


def found(df):
    return {
        r.doc_id: {m["license"]: m["containment"] for m in r.matches}
        for r in records(df)
    }


def test_finds_every_template_at_any_offset_and_after_edits(spark):
    rng, texts = random.Random(1), []
    for _, template in TEMPLATES:
        texts += [
            f"{generate_text(offset, 1)} {template} {generate_text(offset % 3, 2)}"
            for offset in range(17)
        ]
        for num_edits in [1, 2, 3, 4, 5] * 4 if len(template.split()) > 20 else []:
            edited = template.split()
            for index in rng.sample(range(len(edited)), num_edits):
                edited[index] = "other"
            texts.append(
                f"{generate_text(rng.randrange(40), 3)} {' '.join(edited)} {generate_text(30, 4)}"
            )
    expected = {
        doc_id: brute_force_best_match(text) for doc_id, text in enumerate(texts)
    }
    assert any(
        0.8 <= score < 0.83 for scores in expected.values() for score in scores.values()
    )
    assert {} in expected.values()
    assert found(scan_licenses(documents(spark, enumerate(texts)))) == expected


def test_distinguishes_standard_texts_of_related_licenses(spark):
    texts = {
        "BSD-2-Clause": f"All rights reserved. {BSD.format('')}",
        "BSD-3-Clause": f"All rights reserved. {BSD.format(THIRD_CLAUSE)}",
        "GPL-2.0": GNU.format("program", "General", "2"),
        "GPL-3.0": GNU.format("program", "General", "3"),
        "LGPL-2.1": GNU.format("library", "Lesser General", "2.1"),
        "LGPL-3.0": GNU.format("program", "Lesser General", "3"),
        "AGPL-3.0": GNU.format("program", "Affero General", "3"),
    }
    dual_licensed = f"{texts['GPL-2.0']} {texts['GPL-3.0']}"
    actual = records(
        scan_licenses(documents(spark, enumerate([*texts.values(), dual_licensed])))
    )
    assert [row.license for row in actual[:-1]] == list(texts)
    generic = {"GPL-1.0-or-later", "LicenseRef-All-Rights-Reserved"}
    specific = [{match["license"] for match in row.matches} - generic for row in actual]
    assert specific == [*({name} for name in texts), {"GPL-2.0", "GPL-3.0"}]


def test_handles_edge_case_documents(spark):
    notice = "released under “THE  mit\nLICENSE”"
    long_text = f"{generate_text(150_000, 0)} {notice}"
    rows = [
        (1, None),
        (2, ""),
        (3, " ... "),
        (None, notice),
        (5, long_text),
        (5, long_text),
    ]
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert "Exchange" not in get_executed_plan(result_df)
    actual = records(result_df)
    assert [(r.doc_id, r.license) for r in actual] == [
        (doc_id, "MIT" if notice in (text or "") else None) for doc_id, text in rows
    ]
    assert (
        actual[-1].matches[0]["first_word"],
        actual[-1].matches[0]["last_word"],
    ) == (150_002, 150_004)
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert found(scan_licenses(documents(spark, [(1, None)]))) == {1: {}}


def test_breaks_ties_by_longest_template_then_name(spark):
    templates = [
        ("b", "one two three"),
        ("a", "one two three"),
        ("c", "one two three four"),
    ]
    result_df = scan_licenses(documents(spark, [(1, "one two three four")]), templates)
    assert [match["license"] for match in records(result_df)[0].matches] == [
        "c",
        "a",
        "b",
    ]


@pytest.mark.parametrize("containment", [0.7, 0.8, 0.95, 1.0])
def test_lsh_bands_meet_target_false_negative_rate(containment):
    settings = ScanSettings(min_containment=containment)
    assert (1 - settings.window_similarity**2) ** settings.bands <= settings.miss_chance


def test_query_matches_brute_force(spark, sample_folder):
    expected = {
        d.doc_id: brute_force_best_match(d.text)
        for d in read_table_records(sample_folder, "documents")
    }
    assert any(expected.values())
    assert found(queries.document_licenses(spark, sample_folder)) == expected
