"""Test image decoding against Spark's image data source and the classifier on held-out images."""

import random
import re
import struct
import zlib
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pytest

from riskloom.plans.images import augmentation, catalog, classifier, pixels, queries
from riskloom.plans.images.sql import IMAGE_FILE_VALIDATION
from riskloom.sources.pictures import (
    JPEG_END,
    JPEG_START,
    PNG_END,
    PNG_START,
    encode_png,
)
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_logged_values,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    stored,
)
from tests.test_plans import get_plan

# Channel weights for converting RGB to greyscale.
LUMA_WEIGHTS = np.array([0.299, 0.587, 0.114])


def make_image_files_df(spark, contents: dict[str, bytes]):
    rows = [(path, len(content), content) for path, content in contents.items()]
    return make_input_df(spark, "image_files", "path length content", *rows)


def decode_all(spark, *contents: bytes) -> list[np.ndarray | str]:
    """Return a 2D greyscale array for each image, or the error reason if decoding fails."""
    files = make_image_files_df(
        spark, {f"{i:05}": content for i, content in enumerate(contents)}
    )
    rows = sorted(pixels.decoded(files).collect(), key=lambda row: row.path)
    return [
        row.fault or np.reshape(row.levels, (row.height, row.width)) for row in rows
    ]


def make_gradient_image(*channels: int) -> np.ndarray:
    noise = np.random.default_rng(1).random((21, 37, *channels))
    return (
        np.rint(
            (
                np.linspace(0.2, 0.7, 37).reshape(1, 37, *[1] * len(channels))
                + noise / 10
            )
            * 255
        )
        / 255
    )


def reencode_with_jvm(spark, image: np.ndarray, file_format: str) -> bytes:
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio
    buffered_image = image_io.ImageIO.read(
        java.io.ByteArrayInputStream(encode_png(image))
    )
    output_stream = java.io.ByteArrayOutputStream()
    assert image_io.ImageIO.write(buffered_image, file_format, output_stream)
    return bytes(output_stream.toByteArray())


def build_png(header: tuple, data: bytes, palette: bytes = b"") -> bytes:
    chunks = {
        b"IHDR": struct.pack(">IIBBxxB", *header),
        b"PLTE": palette,
        b"IDAT": zlib.compress(data),
    }
    body = b"".join(
        len(payload).to_bytes(4)
        + chunk_type
        + payload
        + zlib.crc32(chunk_type + payload).to_bytes(4)
        for chunk_type, payload in chunks.items()
        if payload
    )
    return PNG_START + body + bytes(4) + PNG_END


def decode_with_jvm(spark, image_dir: Path) -> dict[str, np.ndarray]:
    reader = spark.read.format("image").options(
        dropInvalid=True, recursiveFileLookup=True
    )
    images = {}
    for (image,) in reader.load(str(image_dir)).collect():
        levels = (
            np.frombuffer(image.data, np.uint8).reshape(image.height, image.width, -1)
            / 255
        )
        relative_path = unquote(image.origin).split(f"{image_dir.name}/")[1]
        images[relative_path] = (
            levels[..., 0]
            if image.nChannels == 1
            else levels[..., 2::-1] @ LUMA_WEIGHTS
        )
    return images


@pytest.fixture(scope="module")
def sample_tree(sample_dir, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("x rays")
    for path, content in collect_sorted_rows(
        run_sql(sample_dir, "SELECT path, content FROM image_files")
    ):
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


@pytest.mark.parametrize("channels", [(), (3,)], ids=["grey", "colour"])
def test_png_and_jpeg_round_trip(spark, channels):
    image = make_gradient_image(*channels)
    grey = image @ LUMA_WEIGHTS if channels else image
    contents = (
        reencode_with_jvm(spark, image, file_format) for file_format in ("png", "jpeg")
    )
    lossless, lossy = decode_all(spark, *contents)
    np.testing.assert_allclose(lossless, grey)
    assert np.abs(lossy - grey).mean() < 0.025
    assert lossy.mean() == pytest.approx(grey.mean(), abs=0.002)


def test_jpeg_restart_markers(spark):
    block = reencode_with_jvm(spark, make_gradient_image()[:8, :8], "jpeg")
    width_offset = block.index(b"\xff\xc0") + 7
    scan_offset = block.index(b"\xff\xda")
    header = (
        block[:width_offset] + (16).to_bytes(2) + block[width_offset + 2 : scan_offset]
    )
    restart_interval = bytes.fromhex("FFDD00040001")
    restart_marker = bytes.fromhex("FFD0")
    two_blocks = (
        header
        + restart_interval
        + block[scan_offset:-2]
        + restart_marker
        + block[scan_offset + 10 :]
    )
    one_block_image, two_block_image = decode_all(spark, block, two_blocks)
    np.testing.assert_array_equal(two_block_image, np.tile(one_block_image, 2))


def test_png_filters_palettes_and_interlacing(spark, tmp_path):
    rng = random.Random(1)

    def make_scanlines(*widths: int) -> bytes:
        return b"".join(
            bytes([row % 5]) + rng.randbytes(width) for row, width in enumerate(widths)
        )

    contents = {
        "filters.png": build_png((9, 10, 8, 2, 0), make_scanlines(*[27] * 10)),
        "alpha.png": build_png((3, 5, 8, 6, 0), make_scanlines(*[12] * 5)),
        "palette.png": build_png(
            (4, 5, 8, 3, 0), make_scanlines(*[4] * 5), rng.randbytes(768)
        ),
        "interlaced.png": build_png(
            (5, 3, 8, 2, 1), make_scanlines(3, 3, 3, 9, 6, 6, 15)
        ),
        "four_bits.png": build_png((6, 5, 4, 0, 0), make_scanlines(*[3] * 5)),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    expected = decode_with_jvm(spark, tmp_path)
    for name, image in zip(contents, decode_all(spark, *contents.values())):
        np.testing.assert_allclose(image, expected[name])
    [image_16bit] = decode_all(spark, build_png((1, 1, 16, 0, 0), b"\x00\x80\x00"))
    np.testing.assert_allclose(image_16bit, [[0x8000 / 0xFFFF]])


def test_decoding_corrupt_files_does_not_raise(spark):
    rng = random.Random(2)
    for original in encode_png(make_gradient_image()), reencode_with_jvm(
        spark, make_gradient_image(3), "jpeg"
    ):
        # Deliberately corrupt one random byte in each copy.
        corrupted = [bytearray(original) for _ in range(400)]
        for content in corrupted:
            content[rng.randrange(len(content))] = rng.choice([0, 1, 17, 200, 255])
        truncated_result, *results = decode_all(
            spark, original[:-9], *map(bytes, corrupted)
        )
        assert truncated_result == "corrupt"
        assert all(
            isinstance(result, str) or 0 <= result.min() <= result.max() <= 1
            for result in results
        )
    assert decode_all(spark, build_png((40_000, 40_000, 8, 0, 0), b"")) == [
        "too_many_pixels"
    ]


def test_image_statistics_match_jvm_decoder(spark, sample_dir, sample_tree):
    expected = decode_with_jvm(spark, sample_tree)
    stats = queries.image_intensity(spark, sample_dir).toPandas()
    files = catalog.read_files(spark, sample_tree)
    valid_files = pixels.filter_labelled_images(files).where(
        catalog.has_valid_signature()
    )
    assert set(stats.path) == {row.path for row in valid_files.select("path").collect()}
    contents = ((sample_tree / path).read_bytes() for path in stats.path)
    for row, image in zip(stats.itertuples(), decode_all(spark, *contents)):
        np.testing.assert_allclose(image, expected[row.path], atol=1e-6)
        assert (row.height, row.width) == expected[row.path].shape
        assert row.mean_intensity == pytest.approx(expected[row.path].mean(), abs=0.001)

    stats["size_kb"] = [
        (sample_tree / path).stat().st_size / 1024 for path in stats.path
    ]
    values = stats.melt(["split", "class_name"], ["width", "height", "size_kb"])
    profile = [
        row[3:]
        for row in collect_sorted_rows(queries.image_size_profile(spark, sample_dir))
    ]
    np.testing.assert_allclose(
        profile, values.groupby(["split", "class_name", "variable"]).value.describe()
    )

    histogram = queries.image_grey_histogram(spark, sample_dir).toPandas()
    areas = stats.width * stats.height
    assert histogram.pixels.sum() == areas.sum()
    assert histogram.pixels @ histogram.grey_level / 255 == pytest.approx(
        areas @ stats.mean_intensity, rel=0.002
    )


def test_statistics_include_only_decodable_images_in_class_directories(spark, tmp_path):
    grey = encode_png(np.full((2, 3), 0.2))
    red = encode_png(np.tile([1.0, 0, 0], (4, 5, 1)))
    valid_files = {
        "val/NORMAL/a.JPG": grey,
        "val/NORMAL/b.png": red,
        "test/NORMAL/c.png": grey,
    }
    # Synthetic invalid files: no image data, truncated, wrong extension and wrong directory.
    invalid_files = {
        "val/NORMAL/d.png": PNG_START + PNG_END,
        "val/NORMAL/e.png": grey[:-1],
    }
    invalid_files |= {
        "val/NORMAL/f.txt": grey,
        "val/other/g.png": grey,
        "val/NORMAL/h/i.png": grey,
    }
    files = make_image_files_df(spark, valid_files | invalid_files)
    stats = pixels.measure_images(files, tmp_path)
    assert collect_sorted_rows(stats.select("width", "height", "mean_intensity")) == [
        (3, 2, pytest.approx(0.2)),
        (3, 2, pytest.approx(0.2)),
        (5, 4, pytest.approx(0.299)),
    ]
    reasons = stored(tmp_path / "quarantine").set_index("path").reason.to_dict()
    assert reasons == {"val/NORMAL/d.png": "undecodable", "val/NORMAL/e.png": "corrupt"}
    widths = pixels.profile_image_sizes(files, tmp_path).where("measure = 'width'")
    widths = widths.select("n", "std", "q1")
    assert collect_sorted_rows(widths) == [
        (1, None, 3),
        (2, pytest.approx(2**0.5), 3.5),
    ]
    histogram = pixels.compute_grey_histogram(files, tmp_path).where(
        "split = 'val' AND pixels > 0"
    )
    assert collect_sorted_rows(histogram.select("grey_level", "pixels")) == [
        (51, 6),
        (76, 20),
    ]


def test_directory_inventory_matches_table_inventory(spark, sample_dir, sample_tree):
    assert_same_rows(
        catalog.build_inventory(catalog.read_files(spark, sample_tree)),
        queries.image_inventory(spark, sample_dir),
    )


def test_augmentation_applies_reported_transforms(spark, tmp_path):
    spot_image = np.full((40, 40), 0.3)
    spot_image[11:15, 25:29] = 0.8
    files = make_image_files_df(
        spark,
        {
            "train/NORMAL/a.png": encode_png(spot_image),
            "test/NORMAL/b.png": encode_png(spot_image),
        },
    )
    augmented = augmentation.augment(files, tmp_path, copies=12)
    assert_same_rows(
        augmentation.augment(files.repartition(3), tmp_path, copies=12), augmented
    )
    rows = augmented.collect()
    assert len({row.content for row in rows}) == 12 and {
        row.flipped for row in rows
    } == {False, True}
    for row, image in zip(rows, decode_all(spark, *(row.content for row in rows))):
        assert image.shape == (224, 224)
        assert np.median(image) == pytest.approx(0.3 + row.brightness, abs=0.005)
        initial_offset = complex(-7 if row.flipped else 7, -7) / 40
        expected_offset = initial_offset * row.zoom * np.exp(
            1j * np.radians(row.rotation_degrees)
        ) + complex(row.shift_x, row.shift_y)
        centroid = np.argwhere(image > 0.55 + row.brightness).mean(axis=0)
        assert centroid == pytest.approx(
            [111.5 + 224 * expected_offset.imag, 111.5 + 224 * expected_offset.real],
            abs=1,
        )


@pytest.mark.parametrize("size", [8, 30, 50])
def test_augmentation_runs_without_python_udfs(spark, size):
    image = make_gradient_image()
    input_df = pixels.decoded(
        make_image_files_df(spark, {"a.png": encode_png(image)})
    ).selectExpr(
        "*",
        "true AS flipped",
        "90D AS rotation_degrees",
        "1D AS zoom",
        f"2D / {size} AS shift_x",
        "0D AS shift_y",
        "0.1D AS brightness",
    )
    augmented = augmentation.apply_augmentations(input_df, size)
    assert not re.search("Python|Pandas|Arrow", get_plan(augmented))
    rotated = np.rot90(pixels.resize(image, size)[:, ::-1], -1)
    expected = np.pad(rotated, ((0, 0), (2, 0)), "reflect")[:, :size] + 0.1
    assert np.reshape(augmented.first().levels, (size, size)) == pytest.approx(
        expected, abs=1e-5
    )


def test_classifier_ranks_held_out_images(spark, sample_dir, tmp_path):
    holdout = queries.image_classifier_training(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert holdout.path.str.startswith("test/").all()
    auc = pairwise_auc(holdout.label, holdout.probability)
    assert auc >= 0.75 and read_logged_values(tmp_path)["auc"] == pytest.approx(auc)

    def f1(threshold: float) -> float:
        predicted_positive = holdout.probability >= threshold
        return (
            2
            * holdout.label[predicted_positive].sum()
            / (predicted_positive.sum() + holdout.label.sum())
        )

    assert set(holdout.threshold) == {
        max((percent / 100 for percent in range(10, 95, 5)), key=f1)
    }
    assert (
        holdout.predicted.tolist()
        == (holdout.probability >= holdout.threshold).tolist()
    )

    predictions = (
        queries.image_batch_prediction(spark, sample_dir).toPandas().set_index("path")
    )
    valid_uploads = (
        run_sql(sample_dir, IMAGE_FILE_VALIDATION).to_pandas().query("status == 'ok'")
    )
    assert set(predictions.index) == set(valid_uploads.path)
    matched = holdout.merge(valid_uploads)
    np.testing.assert_allclose(
        predictions.probability[matched.path], matched.probability, atol=1e-6
    )
    expected_confidence = pd.cut(
        (predictions.probability - 0.5).abs(),
        [-1, 0.2, 0.35, 1],
        labels=["LOW", "MEDIUM", "HIGH"],
    )
    assert predictions.confidence.tolist() == expected_confidence.tolist()


def test_activation_maps_locate_opacity_and_invalid_uploads_are_quarantined(
    spark, tmp_path
):
    rng = np.random.default_rng(3)

    def make_scan(has_opacity: bool) -> bytes:
        image = 0.3 + rng.random((32, 32)) / 20
        image[8:12, 20:24] += 0.4 * has_opacity
        return encode_png(image)

    scans = {
        f"train/{class_name}/{i}.png": make_scan(class_name == "PNEUMONIA")
        for class_name in catalog.CLASSES
        for i in range(15)
    }
    # Synthetic files that must be rejected.
    invalid_files = {
        "a.txt": make_scan(True),
        "b.png": b"",
        "c.JPG": JPEG_START + JPEG_END,
    }
    invalid_files["large NORMAL.png"] = make_scan(False) + bytes(5_242_881) + PNG_END
    files = make_image_files_df(spark, scans | invalid_files)
    model, _ = classifier.fit_classifier(
        classifier.build_labelled_examples(files, tmp_path)
    )
    activation_maps = classifier.compute_activation_maps(
        files, model, tmp_path
    ).collect()
    assert {row.path for row in activation_maps} == {*scans, "large NORMAL.png"}
    assert sorted(stored(tmp_path / "quarantine").path) == ["b.png", "c.JPG"]
    assert {
        (row.peak_row, row.peak_column, row.heat_map[2][5]) for row in activation_maps
    } == {(2, 5, 1.0)}
    assert all(row.prediction in row.path for row in activation_maps)

    classifier.save_model(spark, model, tmp_path)
    assert classifier.predict(files, tmp_path, tmp_path).count() == len(scans)
    reasons = stored(tmp_path / "quarantine").sort_values("path").reason
    assert reasons.tolist() == ["bad_type", "corrupt", "undecodable", "too_large"]


def test_augmentation_avoids_interpreted_lambdas_and_quarantines_corrupt_files(
    spark, tmp_path
):
    # The second file is deliberately truncated after its PNG signature.
    contents = {
        "train/NORMAL/a.png": encode_png(make_gradient_image()),
        "train/NORMAL/b.png": PNG_START,
    }
    flip_only_config = augmentation.AugmentationConfig(0.0, 0.0, 0.0, 0.0)
    augmented = augmentation.augment(
        make_image_files_df(spark, contents), str(tmp_path), 30, 1, flip_only_config
    )
    plan = get_plan(augmented, "formatted")
    assert "riskloom_varied_bytes" in plan and "lambdafunction" not in plan
    [row] = augmented.collect()
    [image] = decode_all(spark, bytes(row.content))
    expected = pixels.resize(make_gradient_image(), 30)[:, :: -1 if row.flipped else 1]
    assert image == pytest.approx(expected, abs=0.51 / 255)
    assert stored(tmp_path / "quarantine").path.tolist() == ["train/NORMAL/b.png"]
