import re
from collections import Counter

import pytest

from barwright.llm.licence_templates import TEMPLATES
from barwright.llm.licences import LicenceScanner
from tests.llm.corpus import make_docs_df, make_edge_case_rows, prose

# Synthetic licence notices and hard negatives. None matches a template verbatim.
HELD_OUT_NOTICES = {
    "Copyright 2031 Nobody Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "The toolkit is made available under the MIT license; see the file COPYING.": "mit",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it otherwise.': "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Our library ships under the GNU Lesser General Public License, version 3 or later.": "lgpl",
    "The server comes under the GNU Affero General Public License.": "agpl",
    "Photos are released under CC BY-NC 4.0, unless noted.": "cc-by-nc",
    "Text is shared under CC BY-SA 4.0.": "cc-by-sa",
    "The figures are provided under CC BY 4.0.": "cc-by",
    " * Redistribution and use in source and binary forms, with or\n * without modification, are permitted"
    " provided that the\n * following conditions are met:": "bsd",
    "He lost his license under the bridge.": "unknown",
    "All tables are reserved, and rights of way stay open.": "unknown",
    "The general public may apply for a fishing license.": "unknown",
    "Licensed under the Frobnicator Community License, Version 9.": "unknown",
}


@pytest.fixture(scope="module")
def scanner(spark):
    rows = [
        (i, prose(120, i) + "\nAll rights reserved." * (i % 3 == 0)) for i in range(150)
    ]
    return LicenceScanner.fit(make_docs_df(spark, rows + make_edge_case_rows()))


def detect_licences(spark, scanner, texts):
    licences = dict(
        scanner.scan(make_docs_df(spark, list(enumerate(texts))))
        .select("doc_id", "licence")
        .collect()
    )
    return [licences[doc_id] for doc_id in range(len(texts))]


def test_detects_every_template(spark, scanner):
    cases = {
        text: family for family, templates in TEMPLATES.items() for text in templates
    }
    assert dict(zip(cases, detect_licences(spark, scanner, list(cases)))) == cases


def test_classifies_held_out_notices_standalone_and_embedded(spark, scanner):
    embedded = [
        f"{prose(2_000, i)} {notice} {prose(30, -i)}"
        for i, notice in enumerate(HELD_OUT_NOTICES, 1_000)
    ]
    assert detect_licences(spark, scanner, [*HELD_OUT_NOTICES, *embedded]) == 2 * list(
        HELD_OUT_NOTICES.values()
    )


def test_prediction_without_template_match_is_unconfirmed(spark, scanner):
    scrambled = " ".join(sorted(re.findall(r"\w+", " ".join(TEMPLATES["mpl"]))))
    text = f"{prose(5, 1)}\n\nReleased under the MIT License.\nAll rights reserved.\n{scrambled}"
    (row,) = scanner.scan(make_docs_df(spark, [(1, text)])).collect()
    assert row.families == ["mit", "proprietary"]
    findings = [(finding.family, finding.confirmed) for finding in row.findings]
    assert findings == [("mit", True), ("proprietary", True), ("mpl", False)]


def test_edge_case_rows_are_unknown_and_duplicates_score_identically(spark, scanner):
    notices = [(1, "Licensed under the ISC License")] * 3 + [
        (2, "Licensed under the ISC License")
    ]
    results = scanner.scan(
        make_docs_df(spark, make_edge_case_rows() + notices + [(1, "plain")])
    ).collect()
    expected = (
        [(doc_id, "unknown") for doc_id, _ in make_edge_case_rows()]
        + [(1, "isc")] * 3
        + [(2, "isc"), (1, "unknown")]
    )
    assert Counter((row.doc_id, row.licence) for row in results) == Counter(expected)
    assert len({row.probability for row in results if row.licence == "isc"}) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        LicenceScanner.fit(make_docs_df(spark, []))
        .scan(make_docs_df(spark, []))
        .isEmpty()
    )
