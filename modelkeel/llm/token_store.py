"""Token id storage in raw binary shards, with a minimal perfect hash index for constant-time document lookup.

File layout (all numbers are little-endian)::

    store.json            token id width and index partition count; written last as the commit marker
    manifest/             Parquet with one row per shard: its id, size and global token offset
    shards/NUMBER.ids     the concatenated token ids of the shard's documents, suitable for memory mapping
    shards/NUMBER.docs    one ``DOCUMENT_DTYPE`` record per document in the shard
    index/PART.mph        the key count, then the perfect hash pilots, then one ``SLOT_DTYPE`` record per key

A retried task writes shards under new ids, and the manifest lists only those from the attempt that Spark accepted.
Executors access the files through Arrow, which supports local or mounted directories, HDFS, S3 and GCS.
"""

import json
import secrets
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem, SubTreeFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, expr, xxhash64

from modelkeel.errors import NotFoundError, PublishError
from modelkeel.llm import perfect_hash
from modelkeel.llm.encoding import Encoder
from modelkeel.llm.frames import split_batches, sanitize_text
from modelkeel.llm.perfect_hash import PILOT
from modelkeel.llm.ragged import Ragged, mix64, lengths_to_offsets
from modelkeel.operators.ordering import first_row_per_group
from modelkeel.sources.files import Folder
from modelkeel.sources.shipping import ship_library
from modelkeel.sources.workspace import materialize, store

COUNT_DTYPE = np.dtype("<i8")
DOCUMENT_DTYPE = np.dtype([("key", "<i8"), ("has_key", "?"), ("n_tokens", "<u4")])
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<u4"),
    ]
)

# Shard rollover thresholds (tokens or documents), and the target number of keys per index partition.
SHARD_TOKENS = 1 << 27
SHARD_DOCUMENTS = 1 << 20
KEYS_PER_PARTITION = 100_000

_TOKENS_PER_READ = 1 << 20
_FINGERPRINT_SEED = 4
_LOCATIONS_SCHEMA = (
    "doc_id bigint, shard bigint, offset bigint, start bigint, n_tokens bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus. It is picklable and ``lookup`` does not require Spark, so training jobs can use it."""

    uri: str
    id_bytes: int
    index_parts: int

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        location: str,
        tokenizer_file: str,
        eos_id: int = 0,
        shard_tokens: int = SHARD_TOKENS,
        part_keys: int = KEYS_PER_PARTITION,
    ) -> "TokenStore":
        """Write each document's token ids followed by ``eos_id`` to an empty directory, in ascending ``doc_id`` order.

        Null text is treated as empty. Documents are never split, regardless of length. Rows with duplicate ids are all
        stored, ordered by text hash, and the index points to the first. Rows with null ids are stored last and are not
        indexed. Empty input produces an empty store. Other columns are ignored.
        """
        spark = documents.sparkSession
        encoder = Encoder(tokenizer_file)
        folder = Folder(spark, location)
        if folder.names():
            raise PublishError(f"{folder.uri} is not empty")
        ship_library(spark)
        max_id = max(eos_id, *encoder.tokenizer.get_vocab().values())
        metadata = {
            "id_bytes": 2 if max_id < 2**16 else 4,
            "index_parts": ceil(documents.count() / part_keys) or 1,
        }
        token_store = cls(folder.uri, **metadata)
        for name in ("shards", "index"):
            token_store._files().create_dir(name)
        token_store._write_shards(documents, encoder, eos_id, shard_tokens)
        token_store._write_index(spark)
        folder.create("store.json", json.dumps(metadata).encode())
        return token_store

    @classmethod
    def open(cls, uri: str) -> "TokenStore":
        fs = _file_system(uri)
        if fs.get_file_info("store.json").type == FileType.NotFound:
            raise NotFoundError(f"there is no complete token store at {uri}")
        with fs.open_input_stream("store.json") as metadata_file:
            return cls(uri, **json.loads(metadata_file.read()))

    def lookup(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids using four small reads.

        Fingerprints are collision-free, so a missing ``doc_id`` always returns None.
        """
        key = np.array([doc_id], np.int64)
        fs = self._files()
        path = _index_path(zlib.crc32(str(doc_id).encode()) % self.index_parts)
        if fs.get_file_info(path).type == FileType.NotFound:
            return None
        with fs.open_input_file(path) as index_file:
            n_keys = int(_read_records(index_file, COUNT_DTYPE, 0)[0])
            pilot = _read_records(
                index_file,
                PILOT,
                COUNT_DTYPE.itemsize
                + PILOT.itemsize * perfect_hash.compute_buckets(key, n_keys)[0],
            )
            slots_offset = (
                COUNT_DTYPE.itemsize
                + PILOT.itemsize * perfect_hash.bucket_count(n_keys)
            )
            slot = _read_records(
                index_file,
                SLOT_DTYPE,
                slots_offset
                + SLOT_DTYPE.itemsize
                * perfect_hash.compute_slots(key, pilot, n_keys)[0],
            )[0]
        if slot["fingerprint"] != mix64(key, _FINGERPRINT_SEED)[0]:
            return None
        with fs.open_input_file(_shard_path(slot["shard"], "ids")) as ids_file:
            return _read_records(
                ids_file,
                self._id_type,
                self.id_bytes * slot["offset"],
                slot["n_tokens"],
            )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up keys in bulk, returning one row per distinct ``doc_id`` found, with the same schema as ``read``.

        Keys are shuffled by index partition, and matches are sorted in file order so adjacent reads can be coalesced.
        """

        def locate_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            load_partition = lru_cache(maxsize=1)(self._load_part)
            for batch in batches:
                partition_ids = batch["part"].to_numpy()
                doc_ids = batch["doc_id"].to_numpy()
                for partition_id in np.unique(partition_ids):
                    (pilots, slots), lookup_keys = (
                        load_partition(partition_id),
                        doc_ids[partition_ids == partition_id],
                    )
                    if n_keys := len(slots):
                        candidates = slots[
                            perfect_hash.compute_slots(
                                lookup_keys,
                                pilots[
                                    perfect_hash.compute_buckets(lookup_keys, n_keys)
                                ],
                                n_keys,
                            )
                        ]
                        locations = {"doc_id": lookup_keys} | {
                            name: candidates[name].astype(np.int64)
                            for name in SLOT_DTYPE.names[1:]
                        }
                        yield pa.record_batch(locations).filter(
                            candidates["fingerprint"]
                            == mix64(lookup_keys, _FINGERPRINT_SEED)
                        )

        ship_library(keys.sparkSession)
        distinct_keys_df = (
            keys.select(col("doc_id").cast("bigint"))
            .dropna()
            .distinct()
            .withColumn("part", self._part())
        )
        locations_df = (
            distinct_keys_df.repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(locate_documents, _LOCATIONS_SCHEMA)
        )
        # Location rows are small but each expands to a full document, so scale the task count with the store size.
        n_tasks = max(
            self.index_parts, keys.sparkSession.sparkContext.defaultParallelism
        )
        sorted_df = locations_df.repartition(
            n_tasks, expr(f"start DIV {_TOKENS_PER_READ // 16}")
        ).sortWithinPartitions("start")
        return sorted_df.mapInArrow(self._read_places, _DOCUMENTS_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """Scan all documents, returning ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        ``ids`` contains little-endian unsigned 32-bit integers, regardless of their width on disk.
        """
        return self._shards(spark).mapInArrow(
            lambda shards: self._read_places(self._list_places(shards)),
            _DOCUMENTS_SCHEMA,
        )

    def _write_shards(
        self, documents: DataFrame, encoder: Encoder, eos_id: int, shard_tokens: int
    ) -> None:
        broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            text_batches = split_batches(batches, "text")
            encoded_batches = (
                (batch["doc_id"], broadcast_encoder.value.encode(batch["text"], eos_id))
                for batch in text_batches
            )
            for shard_idx, first_batch in enumerate(encoded_batches):
                shard_info = self._write_shard(
                    chain([first_batch], encoded_batches), shard_tokens
                )
                yield pa.RecordBatch.from_pylist(
                    [{"task": partition_id, "place": shard_idx, **shard_info}]
                )

        # Sort before tokenizing, because range partitioning evaluates its input a second time to sample boundaries.
        texts_df = documents.select(
            col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        sorted_df = texts_df.repartitionByRange(
            asc_nulls_last("doc_id"), xxhash64("text")
        )
        sorted_df = sorted_df.sortWithinPartitions(
            asc_nulls_last("doc_id"), xxhash64("text")
        )
        schema = "task bigint, place bigint, shard bigint, n_documents bigint, n_tokens bigint"
        shards_df = materialize(sorted_df.mapInArrow(write_partition, schema), "shards")
        start_offset = F.sum("n_tokens").over(Window.orderBy("task", "place")) - col(
            "n_tokens"
        )
        store(
            shards_df.select(
                "shard", "n_documents", "n_tokens", start_offset.alias("start")
            ),
            f"{self.uri}/manifest",
        )

    def _write_shard(
        self, encoded_batches: Iterable[tuple[pa.Array, Ragged]], shard_tokens: int
    ) -> dict:
        """Write batches until the shard is full, leaving the remaining batches unconsumed."""
        fs = self._files()
        shard_id = secrets.randbits(63)
        n_documents = 0
        n_tokens = 0
        with (
            fs.open_output_stream(_shard_path(shard_id, "ids")) as ids_file,
            fs.open_output_stream(_shard_path(shard_id, "docs")) as docs_file,
        ):
            for keys, ids in encoded_batches:
                fields = [
                    keys.fill_null(0).to_numpy(),
                    keys.is_valid().to_numpy(zero_copy_only=False),
                    ids.lengths,
                ]
                docs_file.write(np.rec.fromarrays(fields, DOCUMENT_DTYPE).tobytes())
                ids_file.write(ids.values.astype(self._id_type).tobytes())
                n_documents, n_tokens = n_documents + len(ids), n_tokens + len(
                    ids.values
                )
                if n_tokens >= shard_tokens or n_documents >= SHARD_DOCUMENTS:
                    break
        return {"shard": shard_id, "n_documents": n_documents, "n_tokens": n_tokens}

    def _write_index(self, spark: SparkSession) -> None:
        def write_index_partition(group_key: tuple, entries: pa.Table) -> pa.Table:
            keys = entries["doc_id"].to_numpy()
            pilots = perfect_hash.find_pilots(keys)
            slot_indices = perfect_hash.compute_slots(
                keys, pilots[perfect_hash.compute_buckets(keys, len(keys))], len(keys)
            )
            fields = [
                mix64(keys, _FINGERPRINT_SEED),
                *(entries[name].to_numpy() for name in SLOT_DTYPE.names[1:]),
            ]
            slots = np.rec.fromarrays(fields, SLOT_DTYPE)[np.argsort(slot_indices)]
            # Retries are idempotent: every attempt writes the same bytes and publishes the file atomically.
            fs = self._files()
            temp_path = f"index/.{secrets.token_hex(8)}.draft"
            with fs.open_output_stream(temp_path) as index_file:
                index_file.write(
                    np.array(len(keys), COUNT_DTYPE).tobytes()
                    + pilots.tobytes()
                    + slots.tobytes()
                )
            fs.move(temp_path, _index_path(group_key[0].as_py()))
            return pa.table({"n_keys": [len(keys)]})

        locations_df = (
            self._shards(spark)
            .mapInArrow(self._list_places, _LOCATIONS_SCHEMA)
            .dropna(subset="doc_id")
        )
        entries_df = first_row_per_group(
            locations_df, ["doc_id"], ["start"]
        ).withColumn("part", self._part())
        entries_df.groupBy("part").applyInArrow(
            write_index_partition, "n_keys bigint"
        ).write.format("noop").mode("append").save()

    def _shards(self, spark: SparkSession) -> DataFrame:
        """Read the manifest, repartitioned to about one shard per task."""
        ship_library(spark)
        manifest_df = spark.read.schema("shard bigint, start bigint").parquet(
            f"{self.uri}/manifest"
        )
        return manifest_df.repartition(manifest_df.count() or 1)

    def _list_places(
        self, manifest_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the locations of all documents in the given shards."""
        for shard in chain.from_iterable(
            batch.to_pylist() for batch in manifest_batches
        ):
            with self._files().open_input_stream(
                _shard_path(shard["shard"], "docs")
            ) as docs_file:
                records = np.frombuffer(docs_file.read(), DOCUMENT_DTYPE)
            offsets = lengths_to_offsets(records["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(records["key"].copy(), mask=~records["has_key"]),
                    "shard": np.full(len(records), shard["shard"]),
                    "offset": offsets[:-1],
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )

    def _read_places(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read the documents at the given locations, coalescing contiguous reads within a shard."""
        fs = self._files()
        for locations in filter(len, batches):
            shard_ids, offsets, lengths = (
                locations[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            ends = offsets + lengths
            is_boundary = (
                (np.diff(shard_ids) != 0)
                | (offsets[1:] != ends[:-1])
                | (np.diff(ends // _TOKENS_PER_READ) != 0)
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(locations)]
            ):
                doc_offsets = lengths_to_offsets(lengths[start:end])
                with fs.open_input_file(
                    _shard_path(shard_ids[start], "ids")
                ) as ids_file:
                    ids = _read_records(
                        ids_file,
                        self._id_type,
                        self.id_bytes * offsets[start],
                        doc_offsets[-1],
                    ).astype("<u4")
                output_batch = locations.select(["doc_id", "start", "n_tokens"]).slice(
                    start, end - start
                )
                yield output_batch.append_column(
                    "ids", Ragged(ids, doc_offsets).to_binary().cast(pa.binary())
                )

    def _load_part(self, partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Load the pilots and slots of an index partition. Empty partitions have no file."""
        fs = self._files()
        if fs.get_file_info(_index_path(partition_id)).type == FileType.NotFound:
            return np.empty(0, PILOT), np.empty(0, SLOT_DTYPE)
        with fs.open_input_file(_index_path(partition_id)) as index_file:
            n_keys = int(_read_records(index_file, COUNT_DTYPE, 0)[0])
            pilots = _read_records(
                index_file,
                PILOT,
                COUNT_DTYPE.itemsize,
                perfect_hash.bucket_count(n_keys),
            )
            return pilots, _read_records(
                index_file, SLOT_DTYPE, COUNT_DTYPE.itemsize + pilots.nbytes, n_keys
            )

    def _part(self) -> Column:
        return crc32(col("doc_id").cast("string")) % self.index_parts

    @property
    def _id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    def _files(self) -> FileSystem:
        return _file_system(self.uri)


def _file_system(uri: str) -> FileSystem:
    """Return an Arrow filesystem rooted at a Hadoop-style directory URI."""
    if uri.startswith(("file:", "/")):
        return SubTreeFileSystem(
            "/" + uri.removeprefix("file:").lstrip("/"), LocalFileSystem()
        )
    fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return SubTreeFileSystem(path, fs)


def _shard_path(shard_id: int, extension: str) -> str:
    return f"shards/{shard_id}.{extension}"


def _index_path(partition_id: int) -> str:
    return f"index/{partition_id:06d}.mph"


def _read_records(
    source: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int = 1
) -> np.ndarray:
    return np.frombuffer(
        source.read_at(dtype.itemsize * int(count), int(byte_offset)), dtype, int(count)
    )
