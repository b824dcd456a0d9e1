from importlib.resources import files

from tests.llm.rows import ODD, docs
from txnscore.llm.license_scan import scan
from txnscore.llm.license_texts import LICENSES


def test_whole_texts_and_notices(spark):
    mit = LICENSES[0][1]
    texts = [
        *ODD,
        "Copyright (c) 2020 Somebody\n\n" + mit.replace("sublicense", "sublicence").lower(),
        "# (C) 1999 A. N. Other\n" + mit.replace("\n", " ") + "\nAll rights reserved.",
        mit + " And more.",
        "Some text.\n  * released under the MIT licence *\nLicensed under CC BY-NC 4.0.\nLicensed under CC BY-NC 4.0.",
        "Some text released under the MIT License.",
        "The OWN licence: favour organisations",
    ]
    own = spark.createDataFrame([("own", "the own license; favor organizations"), (None, "x"), ("none", None)], "license string, text string")
    out = scan(docs(spark, texts, "license"), own).orderBy("doc_id").collect()
    got = [(r["license"], r["notices"]) for r in out]
    assert got[: len(ODD)] == [(None, [])] * len(ODD)
    assert got[len(ODD) :] == [("MIT", []), ("MIT", ["MIT"]), (None, []), (None, ["CC-BY-NC-4.0", "MIT"]), (None, []), ("own", ["own"])]
    table = docs(spark, texts)
    assert scan(table.union(table)).count() == 2 * len(texts) and scan(table.limit(0)).count() == 0


def test_long_texts_headings_and_holders_without_a_year(spark):
    folder = files("txnscore.llm").joinpath("licenses")
    long = {name: folder.joinpath(f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0")}
    bsd = next(text for name, text in LICENSES if name == "BSD-3-Clause")
    apache = long["Apache-2.0"]
    texts = [
        *long.values(),
        apache[apache.index("TERMS AND CONDITIONS") : apache.index("APPENDIX")],
        apache.replace("[yyyy] [name of copyright owner]", "Somebody Inc."),
        "BSD 3-Clause License\n\nCopyright Somebody LLC\n\n" + bsd,
        # Wrapped so that a line opens with the word, which names no holder here.
        apache.replace("Grant of Copyright License.", "Grant of\nCopyright License."),
        apache[: len(apache) // 2],
    ]
    got = [r["license"] for r in scan(docs(spark, texts)).orderBy("doc_id").collect()]
    assert got == [*long, "Apache-2.0", "Apache-2.0", "BSD-3-Clause", "Apache-2.0", None]
