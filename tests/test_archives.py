"""Test that archives assembled from compressed chunks are readable as standard ZIP files."""

import io
from zipfile import ZipFile

from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.sinks.archives import compress, write_archive

ARCHIVE_MEMBERS = st.dictionaries(
    st.text("abc", min_size=1), st.lists(st.text(), max_size=4), max_size=4
)


@settings(deadline=None, database=None)
@given(ARCHIVE_MEMBERS, st.sampled_from([1, 60, 2**31]))
def test_zip_and_zip64_members_round_trip_with_valid_checksums(
    members, zip64_threshold
):
    stream = io.BytesIO()
    compressed_members = (
        (name, [*map(compress, texts), compress("", last=True)])
        for name, texts in members.items()
    )
    write_archive(stream, compressed_members, zip64_threshold)
    with ZipFile(stream) as archive:
        assert archive.namelist() == list(members)
        assert [archive.read(name).decode() for name in members] == [
            "".join(texts) for texts in members.values()
        ]
