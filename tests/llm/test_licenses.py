import math
import re
import textwrap
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from moorline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from moorline.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from tests.helpers import LARGE_DATA_CONF, assert_rows_equal, make_df, settings
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, with_clashing_columns

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def files(spark, rows):
    return with_clashing_columns(
        make_df(spark, list(rows), "doc_id bigint, path string, text string")
    )


def as_block_comment(text: str) -> str:
    return textwrap.indent(textwrap.fill(text, 70), " * ")


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = {
        "A": ["free to use and free to share"],
        "B": ["use at your own risk", "no use"],
    }
    passages = [
        "Free to use, my friend",
        "use use use at risk",
        "no use",
        "unrelated words",
    ]

    def count_terms(text: str) -> Counter:
        words = re.findall(r"\w+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    texts = {
        name: [*variants, f"SPDX-License-Identifier: {name}"]
        for name, variants in templates.items()
    }
    doc_freq = Counter(
        term
        for variants in texts.values()
        for term in set().union(*map(count_terms, variants))
    )

    def vectorize(text: str) -> dict:
        idf = {term: 1 + math.log(3 / (1 + count)) for term, count in doc_freq.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def cosine(a: str, b: str) -> float:
        return sum(
            weight * vectorize(b).get(term, 0) for term, weight in vectorize(a).items()
        )

    expected = [
        max((cosine(passage, text), name) for name in texts for text in texts[name])
        for passage in passages[:3]
    ]
    result_df = match_templates(
        make_df(spark, [(text,) for text in passages * 2], "passage string"),
        templates,
        0.01,
    )
    assert_rows_equal(result_df.select("cosine", "license"), expected)


def test_distinguishes_similar_license_headers(spark):
    # The copyright holder is made up for the test.
    preamble = "/*\n * Copyright (c) 2021 Example Makers. All rights reserved.\n *\n"
    notices = [
        (name, text) for name, variants in TEMPLATES.items() for text in variants
    ]
    notices += [(name, f"SPDX-License-Identifier: {name}") for name in TEMPLATES]
    headers = [
        f"{preamble}{as_block_comment(text)}\n */\n\n{random_text(1, 300)}"
        for _, text in notices
    ]
    result_df = scan_licenses(
        files(
            spark,
            [(doc_id, f"{doc_id}.c", text) for doc_id, text in enumerate(headers)],
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"), enumerate(name for name, _ in notices)
    )


def test_inherits_nearest_ancestor_license_file(spark):
    tree = {
        "app/LICENSE.md": (MIT, "MIT", "license_file", "app/LICENSE.md"),
        "app/src/deep/a.py": ("code", "MIT", "inherited", "app/LICENSE.md"),
        "app/src/own.py": (APACHE, "Apache-2.0", "header", "app/src/own.py"),
        "app/src/license.py": (
            "no permission to license",
            "MIT",
            "inherited",
            "app/LICENSE.md",
        ),
        "app/lib/LICENSE-MIT": (MIT, "MIT", "license_file", "app/lib/LICENSE-MIT"),
        "app/lib/COPYING": (APACHE, "Apache-2.0", "license_file", "app/lib/COPYING"),
        "./app//lib/x/tied.py": (None, "Apache-2.0", "inherited", "app/lib/COPYING"),
        "app/odd/licence": (
            "Ask me first.",
            UNRECOGNISED,
            "license_file",
            "app/odd/licence",
        ),
        "app/odd/b.py": ("", UNRECOGNISED, "inherited", "app/odd/licence"),
        "app/blank/LICENSE": ("", "MIT", "inherited", "app/LICENSE.md"),
        "application/c.py": ("code", None, None, None),
    }
    with settings(spark, LARGE_DATA_CONF):
        result_df = scan_licenses(
            files(spark, [(1, path, entry[0]) for path, entry in tree.items()])
        )
        actual_df = result_df.select("path", "license", "origin", "declared_in")
        assert_rows_equal(
            actual_df, [(path, *entry[1:]) for path, entry in tree.items()]
        )


def test_first_license_is_primary_and_others_are_bundled(spark):
    # The copyright holders are made up for the test.
    clauses = re.sub(
        r"(?<=[.:]) ",
        "\n\n* ",
        TEMPLATES["BSD-3-Clause"][-1].replace("the copyright holder", "Makers"),
    )
    bsd_text = f"Copyright (c) 2021 Makers\nAll rights reserved.\n\n{clauses}\n\nTHERE IS NO WARRANTY."
    gpl_text = f"Copyright 2019 Others\n\n{TEMPLATES['GPL-3.0'][-1]}"
    bundle = f"{bsd_text}\n\n{APACHE}\n\n{gpl_text}"
    rows = [
        (1, "a/LICENSE", bundle),
        (2, "a/code.py", "code"),
        (3, "b/LICENSE", bundle.replace("\n", "\r\n")),
    ]
    rows += [(4, "c/LICENSE", f"{gpl_text}\n\n{bsd_text}"), (5, "d/LICENSE", bsd_text)]
    assert_rows_equal(
        scan_licenses(files(spark, rows)).select(
            "doc_id", "license", F.array_join("bundled", " ")
        ),
        [(doc_id, "BSD-3-Clause", "Apache-2.0 GPL-3.0") for doc_id in (1, 2, 3)]
        + [(4, "GPL-3.0", "BSD-3-Clause"), (5, "BSD-3-Clause", "")],
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    rows = [
        (0, "LICENSE", APACHE),
        (None, "a/b", None),
        (None, "a/b", None),
        (1, None, "code"),
    ]
    rows += [(2, None, f"{EDGE_CASE_TEXTS[-1]}end. {MIT}")]
    expected = [
        (0, "Apache-2.0"),
        (None, "Apache-2.0"),
        (None, "Apache-2.0"),
        (1, None),
        (2, "MIT"),
    ]
    assert_rows_equal(
        scan_licenses(files(spark, rows)).select("doc_id", "license"), expected
    )
    assert scan_licenses(files(spark, [])).isEmpty()


def test_detects_all_sample_corpus_notices_without_false_positives(spark, typical):
    markers = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    markers |= {"rights reserved": ALL_RIGHTS_RESERVED}
    path = f"{typical}/documents.parquet"
    expected = [
        (
            doc.doc_id,
            next(
                (name for marker, name in markers.items() if marker in doc.text), None
            ),
        )
        for doc in pd.read_parquet(path).itertuples()
    ]
    docs_df = spark.read.parquet(path).withColumn(
        "path", F.concat_ws("/", "source", "doc_id")
    )
    assert_rows_equal(scan_licenses(docs_df).select("doc_id", "license"), expected)
