import pytest

from lintel.llm.jobs import document_licenses
from lintel.llm.licenses import fit_license_model
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_and_unshuffled,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows

# Wordings that the classifier isn't trained on.
UNSEEN_CASES = {
    "Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file.": "BSD",
    "Copyright 2020 Example. All rights reserved. Available under the MIT licence.": "MIT",
    "# This tool is made available under the Apache\n# License 2.0, see NOTICE.": "Apache",
    "You may copy it under the GNU General Public License version 2 or later.": "GPL",
    "The bindings fall under the GNU Lesser General Public Licence.": "LGPL",
    "Our server is covered by the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Photo by a reader, CC BY-SA 4.0": "CC-BY-SA",
    "Text is shared under a Creative Commons Attribution 4.0 licence.": "CC-BY",
    "Slides: CC-BY-NC-ND 3.0": "CC-BY-NC",
    "© 2021 Example Press, all rights reserved": "Proprietary",
    "Licensed under the Frobnitz Community License.": "unknown",
    "You need a fishing licence and the owner's permission here.": "unknown",
    "They studied at MIT and later got a pilot's license.": "unknown",
    "The Apache is a helicopter built under license in several countries.": "unknown",
    "Nothing legal is said here.": "none",
}
# Common wordings. The training set was extended to cover some of these.
COMMON_CASES = {
    "The library is open source under the terms of the MIT license; see COPYING.": "MIT",
    "License: MIT": "MIT",
    "Code samples on this page are licensed under the Apache 2.0 License.": "Apache",
    "The foundation licenses this file to you under the Apache License, Version 2.0.": "Apache",
    "This package uses the 3-clause BSD license.": "BSD",
    "/* SPDX-License-Identifier: BSD-2-Clause */": "BSD",
    "Everything in this folder is offered under the ISC license.": "ISC",
    "License GPLv3+: GNU GPL version 3 or later.": "GPL",
    "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
    "You should have received a copy of the GNU General Public License along with this program.": "GPL",
    "The runtime may be linked under LGPL-2.1 or later.": "LGPL",
    "See the GNU Lesser General Public License for more details.": "LGPL",
    "The community edition is published under AGPLv3.": "AGPL",
    "Files in src are covered by the Mozilla Public License 2.0.": "MPL",
    "Distributed under the Eclipse Public License, either version 1.0 or any later one.": "EPL",
    "This open access article is distributed under the Creative Commons Attribution License.": "CC-BY",
    "Map data: CC BY 3.0": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; more terms may apply.": "CC-BY-SA",
    "Republish our stories for free under CC BY-ND 4.0.": "CC-BY-ND",
    "The course notes carry a Creative Commons Attribution-NonCommercial 3.0 Unported License.": "CC-BY-NC",
    "The tables are released under CC0.": "Public-Domain",
    "I hereby place this code in the public domain.": "Public-Domain",
    "Copyright 1999-2024 Example Holdings Ltd. ALL RIGHTS RESERVED.": "Proprietary",
    "The council revoked the taxi driver's licence on Monday.": "unknown",
    "Enter your license key to activate the product.": "unknown",
    "Copyright law differs from country to country.": "unknown",
    "The prisoner was released under strict conditions.": "unknown",
    "The app asks for permission to use the camera.": "unknown",
    "The tax redistributes income between the regions.": "unknown",
    "The weights come with the Acme Open Model License.": "unknown",
}
# Held-out wordings for evaluation only: no training examples or hyperparameters are derived from them.
HELD_OUT_CASES = {
    "Icons are provided under a Creative Commons Attribution Share Alike 2.5 licence.": "CC-BY-SA",
    "Figure 2 is reused under CC BY-SA 3.0 from the atlas.": "CC-BY-SA",
    "Episodes are licensed under Creative Commons Attribution Non-Commercial No Derivatives.": "CC-BY-NC",
    "Lecture videos: CC BY-NC-SA": "CC-BY-NC",
    "The essay appears under a Creative Commons Attribution-NoDerivs 3.0 License.": "CC-BY-ND",
    "Image by a volunteer (CC BY 2.0), cropped.": "CC-BY",
    "Except where noted, pages here fall under a Creative Commons Attribution 3.0 Unported licence.": "CC-BY",
    "All metadata is waived under CC0 1.0 Universal.": "Public-Domain",
    "The author has placed these photographs in the public domain.": "Public-Domain",
    '"license": "ISC",': "ISC",
    "This plugin is MIT licensed.": "MIT",
    "Contributions will be licensed under the project's MIT License.": "MIT",
    "The SDK ships under the Apache Software License, version 1.1.": "Apache",
    "It is free to use under the New BSD License.": "BSD",
    "The kernel module is released under the GNU GPL v2.": "GPL",
    "See the GNU General Public License for more details.": "GPL",
    "SPDX-License-Identifier: LGPL-3.0-or-later": "LGPL",
    "You should have received a copy of the GNU Lesser General Public License with this library.": "LGPL",
    "The backend is AGPL-3.0 licensed.": "AGPL",
    "The contents of this file are subject to the Mozilla Public License Version 1.1.": "MPL",
    "# SPDX-License-Identifier: EPL-1.0": "EPL",
    "(c) Example Media Group. All rights reserved worldwide.": "Proprietary",
    "Doctors need a state license before they may practise.": "unknown",
    "The station lost its broadcasting licence in 1994.": "unknown",
    "Creative Commons is a charity that was founded in 2001.": "unknown",
    "Tickets are available under the stairs, with the manager's permission.": "unknown",
    "Each seat needs its own commercial license, version 3 included.": "unknown",
    "The font is licensed under the Example Type License 1.1.": "unknown",
    "The singer sued the label over copyright.": "unknown",
    "MIT researchers asked for permission to test the drone.": "unknown",
}
LICENSE_BY_PHRASE = {
    "GNU General Public": "GPL",
    "MIT License": "MIT",
    "Apache License": "Apache",
    "CC BY-NC": "CC-BY-NC",
    "All rights reserved": "Proprietary",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_classifies_unseen_wordings(spark, model):
    assert (
        dict(
            model.scan(documents(spark, UNSEEN_CASES))
            .select("text", "license")
            .collect()
        )
        == UNSEEN_CASES
    )


@pytest.mark.parametrize(
    "wordings", [COMMON_CASES, HELD_OUT_CASES], ids=["common", "held out"]
)
def test_meets_accuracy_threshold_and_never_predicts_wrong_license(
    spark, model, wordings
):
    predictions = dict(
        model.scan(documents(spark, wordings)).select("text", "license").collect()
    )
    mismatches = {
        text: family for text, family in predictions.items() if family != wordings[text]
    }
    assert len(mismatches) <= 0.2 * len(wordings) and set(mismatches.values()) <= {
        "unknown"
    }, mismatches


def test_detects_licenses_in_sample_documents(spark, samples):
    rows = read_table_rows(samples / "sf0.1", "documents")
    expected = [
        (
            row["doc_id"],
            sorted(
                family
                for phrase, family in LICENSE_BY_PHRASE.items()
                if phrase in row["text"]
            ),
        )
        for row in rows
    ]
    assert_rows(
        document_licenses(spark, str(samples / "sf0.1")).select("doc_id", "families"),
        expected,
    )


def test_scan_handles_edge_cases_and_multiple_notices(spark, model):
    multi_notice_text = f"All rights reserved.\n{generate_text(0, 20_000)}\nReleased under the MIT License."
    input_df = with_clashing_columns(
        documents(spark, [multi_notice_text, multi_notice_text, *EDGE_CASE_TEXTS])
    )
    first, second, *edge_case_rows = model.scan(input_df).collect()
    assert first.license == second.license == "MIT" and first.families == [
        "MIT",
        "Proprietary",
    ]
    assert [(notice.paragraph, notice.family) for notice in first.notices] == [
        (0, "Proprietary"),
        (2, "MIT"),
    ]
    assert {
        (row.license, len(row.families), len(row.notices), row["a.b"])
        for row in edge_case_rows
    } == {("none", 0, 0, "mine")}


def test_scan_runs_in_jvm_without_shuffle(spark, model):
    assert_native_and_unshuffled(
        model.scan(spark.range(3).selectExpr("string(id) AS text"))
    )
