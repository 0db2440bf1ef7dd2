from tessera.llm import licenses


def names(text):
    return [(name, text[a:b].split()[0]) for name, a, b in licenses.licences(text)]


def test_notices_and_whole_texts():
    s = licenses.SENTENCES
    wrapped = s["mit-grant"].replace(" of this software", "\n of this  software") + ":\n\n" + s["mit-notice"] + ".\n\n" + s["mit-warranty"].lower() + "."
    assert names("Intro text\nReleased under the MIT license\nmore") == [("MIT", "Released")]
    assert names("Copyright X.\n" + wrapped) == [("MIT", "Permission")]
    assert names("Good work. All rights reserved. Licensed under CC BY-NC 4.0.") == [("All rights reserved", "All"), ("CC-BY-NC-4.0", "Licensed")]
    assert names(s["apache-grant"] + ".\n" + s["apache-copy"]) == [("Apache-2.0", "Licensed")]


def test_order_and_completeness_count():
    s = licenses.SENTENCES
    assert names(". ".join([s["mit-notice"], s["mit-grant"], s["mit-warranty"]])) == []
    two = [s["bsd-grant"], s["bsd-source"], s["bsd-binary"]]
    assert names(": \n".join(two)) == [("BSD-2-Clause", "Redistribution")]
    assert names(". ".join([*two, s["bsd-names"]])) == [("BSD-3-Clause", "Redistribution")]
    assert names("all rights reserved to them") == names("") == licenses.licences(None) == []


def test_named_organisations_and_common_notices():
    s = licenses.SENTENCES
    terms = ". ".join([s["bsd-grant"], s["bsd-source"], s["bsd-binary"]])
    for names_of in ("the University nor the names of its contributors", "Some Company Inc. nor the names of its contributors"):
        assert names(f"{terms}. 3. Neither the name of {names_of} {licenses.ENDORSE}.")[0][0] == "BSD-3-Clause"
    grant = "# Tool is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n" \
            "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n# " + s["gpl-warranty"] + "."
    assert [n for n, _ in names(grant.format("General Public License"))] == ["GPL-3.0"]
    assert [n for n, _ in names(grant.format("Affero General Public License"))] == ["AGPL-3.0"]
    for licence in licenses.NAMES:
        assert [n for n, _ in names(f"// SPDX-License-Identifier: {licence}\n")] == [licence]
        assert [n for n, _ in names(f"This work is licensed under the {licenses.NAMES[licence][0]}.")] == [licence]
    assert names("This work is not licensed under the MIT License.") == []


def test_another_table():
    table = licenses.LicenceTable({"own": "Free for all members of the club"}, {"Club": [["own"]]}, {"own": ["Free for * of the club"]})
    assert licenses.licences("Free for guests of the club. All rights reserved.", table) == [("Club", 0, 27)]


def test_rules_name_known_sentences():
    assert {i for rules in licenses.RULES.values() for rule in rules for i in rule} == set(licenses.SENTENCES)


def test_scan(documents, odd_rows):
    rows = [*odd_rows, (50, "x\nAll rights reserved."), (50, "x\nAll rights reserved.")]
    found = licenses.scan_licences(documents(rows)).collect()
    assert [tuple(r) for r in found] == [(50, "All rights reserved", 2, 21)] * 2
    assert licenses.scan_licences(documents(rows).limit(0)).collect() == []
