import gzip
import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

from hexbeat.queries import exports
from tests.builders import make_incident, write_data_folder


def test_point_export_writes_gzipped_json_lines_partitioned_by_language(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path, incidents=[(seq, *make_incident()) for seq in range(500)]
    )
    files = [
        Path(urlparse(uri).path)
        for uri in exports.localized_point_export(spark, data_dir).inputFiles()
    ]
    assert sum(file.stat().st_size for file in files) < 30 * 2 * 500
    lines = [
        (file.parent.name, line)
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]
    assert Counter(
        (partition_dir, json.loads(line.decode())["id"])
        for partition_dir, line in lines
    ) == {(f"lang={lang}", str(seq)): 1 for lang in ("en", "fr") for seq in range(500)}
