"""Golden cases for the operators, on small rows built here, including odd ones.

Each case is worked out by hand from the operator's stated rule: band
edges of the grade, malformed log tokens, voided probe readings, empty
stream directories, timestamp repair, resampling and segmentation.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadscope.functions.ordering import shuffled
from loadscope.operators import outputs, planning, probes, scoring, telemetry, timeline

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _telemetry(spark, rows):
    """Telemetry rows (run_id, sample_seq, gpu_util_pct, total_streams, temp_c); other columns NULL or 0."""
    schema = ("run_id bigint, sample_seq bigint, ts timestamp, gpu_util_pct double, total_streams bigint, "
              "temp_c bigint, enc1_load bigint, enc2_load bigint, vram_used_mb bigint, vram_total_mb bigint, "
              "power_w double, playlists bigint, segments bigint, output_mb double")
    full = [(r, s, T0 + dt.timedelta(seconds=s), u, n, t, n, 0, None, None, None, None, None, None)
            for r, s, u, n, t in rows]
    return spark.createDataFrame(full, schema)


def _listing(spark, rows):
    return spark.createDataFrame(
        [(r, p, d, b, T0) for r, p, d, b in rows],
        "run_id bigint, path string, is_dir boolean, size_bytes bigint, mtime timestamp")


def _runs(spark, rows):
    """Runs (run_id, mode, streams_per_encoder, encoders)."""
    return spark.createDataFrame(
        [(r, m, n, e, 120, 1, n * e, 10, 120, 200) for r, m, n, e in rows],
        "run_id bigint, mode string, streams_per_encoder bigint, encoders bigint, duration_s bigint, "
        "start_stream bigint, end_stream bigint, video_count bigint, video_duration_s bigint, max_streams bigint")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, encoder_id bigint, line_no bigint, line string")


# ------------------------------------------------------------------ grading


def test_grade_band_edges(spark):
    # run 1: every statistic exactly on the top band edge; run 2: just below; run 3: no telemetry
    tel = _telemetry(spark, [(1, 1, 80.0, 100, 75), (2, 1, 79.99, 99, 76), (2, 1, 79.99, 99, 76)])
    listing = _listing(spark, [
        (1, "output/nvenc1/stream001", True, 0), (1, "output/nvenc1/stream001/playlist.m3u8", False, 10),
        (1, "output/nvenc2/stream002", True, 0), (1, "output/nvenc2/stream002/playlist.m3u8", False, 10),
        (2, "output/nvenc1/stream001", True, 0), (2, "output/nvenc1/stream001/playlist.m3u8", False, 0),
    ])
    runs = _runs(spark, [(1, "standard", 50, 2), (2, "standard", 50, 2), (3, None, 10, 2)])
    got = {r.run_id: r for r in scoring.performance_grade(runs, tel, listing).collect()}
    assert (got[1].util_score, got[1].success_score, got[1].streams_score, got[1].temp_score) == (25, 35, 25, 15)
    assert (got[1].total_score, got[1].grade) == (100, "A+")
    assert (got[2].util_score, got[2].success_score, got[2].streams_score, got[2].temp_score) == (20, 0, 20, 12)
    assert (got[2].total_score, got[2].grade) == (52, "C")
    assert got[3].util_mean is None and got[3].temp_max is None and got[3].total_score == 0


def test_encoder_without_directories_counts_zero(spark):
    listing = _listing(spark, [(1, "output/nvenc1/stream001", True, 0),
                               (1, "output/nvenc1/stream001/playlist.m3u8", False, 5)])
    runs = _runs(spark, [(1, "custom", 1, 2)])
    got = {r.encoder_id: r for r in outputs.encoder_success(outputs.stream_status(listing), runs).collect()}
    assert (got[1].ok, got[1].failed, got[1].rate) == (1, 0, 100.0)
    assert (got[2].ok, got[2].failed, got[2].rate, got[2].mb) == (0, 0, 0.0, 0.0)


def test_stream_status_empty_and_odd_directories(spark):
    listing = _listing(spark, [
        (1, "output/nvenc1/stream001", True, 0),                      # prepared, never used
        (1, "output/nvenc1/stream002", True, 0),
        (1, "output/nvenc1/stream002/playlist.m3u8", False, 0),       # empty playlist
        (1, "output/nvenc1/stream002/segment_000.ts", False, 700),
        (1, "output/nvenc2/stream_x", True, 0),                       # name without digits
        (1, "output/nvenc2/stream_x/sub/deep.ts", False, 30),
        (1, "output/nvenc3/stream003", True, 0),                      # not an encoder folder
    ])
    got = {r.dir_name: r for r in outputs.stream_status(listing).collect()}
    assert set(got) == {"stream001", "stream002", "stream_x"}
    assert (got["stream001"].ok, got["stream001"].playlist_bytes, got["stream001"].dir_bytes) == (False, None, 0)
    assert (got["stream002"].ok, got["stream002"].playlist_bytes, got["stream002"].dir_bytes) == (False, 0, 700)
    assert (got["stream_x"].stream_id, got["stream_x"].dir_bytes) == (None, 30)


def test_grade_invariants_hold_under_repartitioning(spark):
    tel = _telemetry(spark, [(r, s, float((r * 7 + s) % 100), (r * s) % 130, 60 + r % 30)
                             for r in range(1, 30) for s in range(1, 20)])
    listing = _listing(spark, [(r, f"output/nvenc{1 + r % 2}/stream{r:03d}", True, 0) for r in range(1, 30)])
    runs = _runs(spark, [(r, "standard", 50, 2) for r in range(1, 30)])
    a = sorted(scoring.performance_grade(runs, tel, listing).collect())
    b = sorted(scoring.performance_grade(runs.repartition(7), tel.repartition(5), listing.repartition(3)).collect())
    assert a == b
    assert all(0 <= r.total_score <= 100 for r in a)
    status = outputs.stream_status(listing)
    succ = outputs.encoder_success(status, runs)
    assert succ.agg(F.sum(F.col("ok") + F.col("failed"))).first()[0] == status.count()


# --------------------------------------------------------------------- logs


# ------------------------------------------------------------------- probes


def _probes(spark, rows):
    return spark.createDataFrame([(1, i, T0, k, p) for i, (k, p) in enumerate(rows)],
                                 "run_id bigint, sample_seq bigint, ts timestamp, kind string, payload string")


def test_gpu_probe_void_rules(spark):
    base = "2026/03/01 12:00:00.000, Kestrel K90 24GB, 24564, 1000, 23564"
    rows = [
        ("gpu", base + ", [N/A], 5, 50, 100.5, 2000, 10000\r"),   # [N/A] reads 0, CR trimmed
        ("gpu", base + ", 40, 5, 50.5, 100, 2000, 10000"),        # decimal temperature voids
        ("gpu", "2026/03/01 12:00:00.000, K, 0, 0, 0, 1, 1, 1, 1, 1, 1"),  # total 0 voids
        ("gpu", base),                                            # too few fields
        ("gpu", None),
        ("gpu", base + ", 40, 5, 50, 100, 2000, 10000, extra"),   # extra fields ignored
    ]
    got = [r.asDict() for r in probes.parse_gpu_probe(_probes(spark, rows)).orderBy("sample_seq").collect()]
    assert [r["valid"] for r in got] == [True, False, False, False, False, True]
    assert got[0]["gpu_util_pct"] == 0.0 and got[0]["power_w"] == 100.5 and got[0]["memory_clock_mhz"] == 10000
    assert got[0]["vram_pct"] == pytest.approx(100 * 1000 / 24564)
    assert all(r["vram_total_mb"] is None and r["gpu_name"] is None for r in got[1:5])


def test_encoder_probe_and_apps(spark):
    rows = [
        ("encoder", "12, 29.5, 3400"), ("encoder", "[N/A], [N/A], [N/A]"), ("encoder", None),
        ("apps", "101, ffmpeg, 150\r\n102, ffmpeg, 151\n\n"),
        ("apps", "201, ffmpeg, 150\n202, ffmpeg, [N/A]"),            # one bad line voids the payload
        ("apps", "short line\n301, ffmpeg, 9"),                     # short lines are skipped
    ]
    df = _probes(spark, rows)
    enc = [tuple(r)[3:] for r in probes.parse_encoder_probe(df).orderBy("sample_seq").collect()]
    assert enc == [(12, 29.5, 3400.0), (0, 0.0, 0.0), (0, 0.0, 0.0)]
    apps = sorted((r.pid, r.process_name, r.gpu_memory_mb) for r in probes.parse_compute_apps(df).collect())
    assert apps == [(101, "ffmpeg", 150), (102, "ffmpeg", 151), (301, "ffmpeg", 9)]
    quality = probes.probe_quality_report(df).first()
    assert (quality.encoder_zeroed, quality.apps_voided, quality.null_payloads) == (2, 1, 1)


def test_encoder_slots_by_pid(spark):
    cmd = ["ffmpeg", "-hwaccel", "cuda"] + ["-i", "in.mp4"] * 3 + ["-c:v", "h264_nvenc"]
    rows = [(1, 1, 300, "ffmpeg", cmd), (1, 1, 200, "ffmpeg", cmd[:5] + cmd[-2:]), (1, 1, 400, "ffmpeg", cmd),
            (1, 1, 100, "FFmpeg", cmd), (1, 1, 50, "ffmpeg", None), (1, 2, 60, "python", ["python"])]
    df = spark.createDataFrame(
        [(r, s, T0, T0 - dt.timedelta(seconds=5), p, n, c, 1.0, 2 * 1048576) for r, s, p, n, c in rows],
        "run_id bigint, sample_seq bigint, ts timestamp, created_at timestamp, pid bigint, name string, "
        "cmdline array<string>, cpu_pct double, rss_bytes bigint")
    load = {r.sample_seq: tuple(r)[2:] for r in probes.encoder_load(df).collect()}
    assert load == {1: (1, 3, 7, 3), 2: (0, 0, 0, 0)}
    procs = probes.encoder_processes(df).where("pid = 300").first()
    assert (procs.memory_mb, procs.runtime_s) == (2.0, 5.0)


# ----------------------------------------------------------------- planning


def test_manifest_job_sheet_and_capacity(spark):
    runs = _runs(spark, [(1, "custom", 2, 2), (2, "Standard", 0, 1), (3, "maximum", 7, 1)])
    runs = runs.withColumn("host_id", F.lit(9).cast("bigint")).withColumn("resolution", F.lit(" 1920X1080")) \
        .withColumn("fps", F.lit(None).cast("bigint")).withColumn("preset", F.lit("P4")) \
        .withColumn("bitrate", F.lit("3500k")).withColumn("segment_s", F.lit(None).cast("bigint"))
    man = sorted((r.run_id, r.stream_id, r.encoder_id, r.input_path, r.playlist_path)
                 for r in planning.stream_manifest(runs).where("run_id = 1").collect())
    assert man[0] == (1, 1, 1, "input/test_video_001.mp4", "output/nvenc1/stream001/playlist.m3u8")
    assert man[2][:3] == (1, 3, 2)
    jobs = planning.job_parameters(runs).where("run_id = 1 and stream_id = 4").first()
    assert (jobs.input_index, jobs.width, jobs.height, jobs.fps, jobs.preset) == (1, 1920, 1080, 30, "P4")
    assert (jobs.bitrate_kbps, jobs.bufsize_kbps, jobs.segment_s) == (3500, 14000, 6)
    assert planning.stream_manifest(runs).where("run_id = 2").count() == 0   # 'Standard' is not a mode name
    assert planning.stream_manifest(runs).where("run_id = 3").count() == 100
    hosts = spark.createDataFrame([(9, 20000, 16000, 10 ** 9, 8 * 1024 * 1024, "KESTREL K80")],
                                  "host_id bigint, vram_free_mb bigint, vram_total_mb bigint, disk_free_kb bigint, "
                                  "ram_kb bigint, gpu_name string")
    cap = {r.run_id: r for r in planning.capacity_check(runs, hosts).collect()}
    assert (cap[3].streams, cap[3].vram_ok, cap[3].warnings) == (100, True, ["ram", "vram_total", "gpu_model"])
    unknown = planning.capacity_check(runs.withColumn("host_id", F.lit(77).cast("bigint")), hosts).first()
    assert (unknown.vram_ok, unknown.disk_ok, unknown.passes, unknown.warnings) == (False, False, False, [])


def test_verify_inputs_truncates_duration(spark):
    runs = _runs(spark, [(1, "custom", 2, 1)]).withColumn("video_count", F.lit(3).cast("bigint"))
    videos = spark.createDataFrame(
        [(1, 1, "input/test_video_001.mp4", 120.9, T0), (1, 2, "input/test_video_002.mp4", 119.99, T0),
         (1, 2, "input/test_video_002.mp4", 120.0, T0 - dt.timedelta(days=1))],
        "run_id bigint, stream_id bigint, path string, duration_s double, probed_at timestamp")
    videos = videos.withColumn("size_bytes", F.lit(1).cast("bigint"))
    got = {r.video_num: r.status for r in planning.verify_inputs(runs, videos).collect()}
    assert got == {1: "valid", 2: "bad_duration", 3: "missing"}
    todo = {r.video_num: (r.action, r.batch, r.tone_hz)
            for r in planning.pending_inputs(planning.verify_inputs(runs, videos)).collect()}
    assert todo == {2: ("recreate", 1, 1050), 3: ("create", 1, 1100)}


def test_fit_dimensions_examples(spark):
    runs = _runs(spark, [(1, "custom", 2, 1)]).withColumn("resolution", F.lit("1280x720")) \
        .withColumn("fps", F.lit(30).cast("bigint")).withColumn("preset", F.lit("p4")) \
        .withColumn("bitrate", F.lit("2M")).withColumn("segment_s", F.lit(6).cast("bigint"))
    videos = spark.createDataFrame(
        [(1, 1, 1920, 1080, T0, 120.0, 1), (1, 2, 1080, 1920, T0, 120.0, 1)],
        "run_id bigint, stream_id bigint, width bigint, height bigint, probed_at timestamp, duration_s double, "
        "size_bytes bigint")
    got = {r.stream_id: (r.out_width, r.out_height) for r in planning.fit_dimensions(runs, videos).collect()}
    assert got == {1: (1280, 720), 2: (405, 720)}


# ----------------------------------------------------------------- timeline


def _frames(spark, rows):
    """Frames (frame_idx, pts_us, duration_us, is_key, size_bytes) of run 1, stream 1."""
    return spark.createDataFrame([(1, 1, *r) for r in rows],
                                 "run_id bigint, stream_id bigint, frame_idx bigint, pts_us bigint, "
                                 "duration_us bigint, is_key boolean, size_bytes bigint")


def _timeline_runs(spark, duration_s=0, fps=10, segment_s=6):
    return spark.createDataFrame([(1, duration_s, fps, segment_s)],
                                 "run_id bigint, duration_s bigint, fps bigint, segment_s bigint")


def test_fill_shift_and_trim(spark):
    # frame 0 lacks pts (counts back from frame 1), frame 2 lacks pts (counts on from 1), row 3 is stored twice
    frames = _frames(spark, [(0, None, 10, True, 1), (1, 1000, 20, False, 1), (2, None, 30, False, 1),
                             (3, 2000, 40, False, 1), (3, 2000, 40, False, 1)])
    got = {r.frame_idx: r.pts_us for r in timeline.normalize_timeline(frames, _timeline_runs(spark)).collect()}
    assert got == {0: 0, 1: 10, 2: 30, 3: 1010}
    trimmed = timeline.normalize_timeline(frames, _timeline_runs(spark, duration_s=1)).collect()
    assert len(trimmed) == 4    # 1 s = 1,000,000 us keeps all
    none_known = _frames(spark, [(0, None, 10, True, 1)])
    assert timeline.normalize_timeline(none_known, _timeline_runs(spark)).count() == 0


def test_resample_example(spark):
    # 10 fps, frames 0..3 at 0, 40, 100, 410 ms: slots 0..4 hold frames 1, 2, 2, 2, 3
    frames = _frames(spark, [(0, 0, 40000, True, 1), (1, 40000, 60000, False, 1),
                             (2, 100000, 310000, False, 1), (3, 410000, 10000, False, 1)])
    runs = _timeline_runs(spark, fps=10)
    got = sorted((r.slot, r.frame_idx, r.repeated)
                 for r in timeline.resample_frames(timeline.normalize_timeline(frames, runs), runs).collect())
    assert got == [(0, 1, False), (1, 2, False), (2, 2, True), (3, 2, True), (4, 3, False)]


def test_segment_and_playlist_example(spark):
    # 20 s at 1 fps, keyframes every 4 s, segments of 6 s: durations 8, 4, 8 s
    frames = _frames(spark, [(i, i * 1_000_000, 1_000_000, i % 4 == 0, 100) for i in range(20)])
    runs = _timeline_runs(spark, segment_s=6)
    segs = timeline.segment_frames(timeline.normalize_timeline(frames, runs), runs)
    got = sorted((r.seg_idx, r.start_us, r.duration_us, r.frames, r.bytes) for r in segs.collect())
    assert got == [(0, 0, 8_000_000, 8, 800), (1, 8_000_000, 4_000_000, 4, 400),
                   (2, 12_000_000, 8_000_000, 8, 800)]
    playlist = timeline.build_playlists(segs).first().playlist
    assert playlist == ("#EXTM3U\n#EXT-X-VERSION:3\n#EXT-X-TARGETDURATION:8\n#EXT-X-MEDIA-SEQUENCE:0\n"
                        "#EXT-X-PLAYLIST-TYPE:EVENT\n#EXTINF:8.000000,\nsegment_000.ts\n#EXTINF:4.000000,\n"
                        "segment_001.ts\n#EXTINF:8.000000,\nsegment_002.ts\n")


def test_blocked_windows_match_small_blocks(spark):
    # the same stream processed with tiny blocks (many block boundaries) gives the same timeline
    frames = _frames(spark, [(i, None if i % 3 == 1 else i * 1000, 1000, i % 5 == 0, 1) for i in range(50)])
    filled_default = sorted(timeline.fill_timestamps(frames).collect())
    filled_small = sorted(timeline.fill_timestamps(frames, block=4).collect())
    assert filled_default == filled_small
    assert [r.pts_us for r in filled_default] == [i * 1000 for i in range(50)]


# ---------------------------------------------------------------- telemetry


def test_threshold_levels(spark):
    tel = _telemetry(spark, [(1, 1, 0.0, 0, 80), (1, 2, 0.0, 0, 85), (1, 3, 0.0, 0, 79), (1, 4, 0.0, 0, None)])
    tel = tel.withColumn("cpu_pct", F.lit(95.0)).withColumn("host_mem_pct", F.lit(89.9))
    got = sorted((r.sample_seq, r.metric, r.level) for r in telemetry.threshold_alerts(tel).collect())
    assert (1, "temp", "warning") in got and (2, "temp", "critical") in got
    assert not any(m == "temp" and s in (3, 4) for s, m, _ in got)
    assert all(level == "critical" for _, m, level in got if m == "cpu")
    assert not any(m == "host_mem" for _, m, _ in got)


def test_score_regressions_follow_start_order_per_host_and_mode(spark):
    grades = spark.createDataFrame([(1, 90), (2, 70), (3, 85), (4, 50), (5, 60)], "run_id bigint, total_score bigint")
    runs = spark.createDataFrame(
        [(1, 7, " Standard", T0), (2, 7, "standard", T0 + dt.timedelta(days=1)),
         (3, 7, "standard", T0 + dt.timedelta(days=2)), (4, 8, "standard", T0), (5, 7, None, T0)],
        "run_id bigint, host_id bigint, mode string, started_at timestamp")
    got = {r.run_id: (r.prev_run_id, r.delta, r.regressed) for r in scoring.score_regressions(grades, runs).collect()}
    assert got == {1: (None, None, False), 2: (1, -20, True), 3: (2, 15, False), 4: (None, None, False),
                   5: (None, None, False)}


def test_job_sheet_odd_resolutions_and_bitrates(spark):
    base = _runs(spark, [(1, "custom", 1, 1)]).withColumn("fps", F.lit(25).cast("bigint")) \
        .withColumn("preset", F.lit(None).cast("string")).withColumn("segment_s", F.lit(4).cast("bigint"))
    cases = [(" 1280 x 720 ", "2m", (1280, 720, 2000)), ("1280x", "3500K", (None, None, 3500)),
             ("-1x5", "1.5M", (None, None, 1500)), ("1x2x3", "fast", (None, None, None)),
             (None, None, (1280, 720, 2000))]
    for res, bitrate, want in cases:
        runs = base.withColumn("resolution", F.lit(res).cast("string")).withColumn("bitrate", F.lit(bitrate).cast("string"))
        row = planning.job_parameters(runs).first()
        assert (row.width, row.height, row.bitrate_kbps) == want, (res, bitrate)
        assert (row.preset, row.fps, row.segment_s) == ("p4", 25, 4)


def test_missing_readings_are_skipped_or_count_as_zero(spark):
    df = spark.createDataFrame([(1, 1, 60.0, None), (1, 2, None, 80), (1, 2, None, 80)],
                               "run_id bigint, sample_seq bigint, gpu_util_pct double, temp_c bigint").withColumn("power_w", F.lit(1.0))
    assert telemetry.gpu_util_stats(df).first()[1:5] == (1, 60.0, 60.0, 60.0)
    assert telemetry.gpu_util_stats(df, missing="zero").first()[1:5] == (2, 30.0, 60.0, 0.0)
    assert telemetry.thermal_power_stats(df, missing="zero").first().temp_mean == 40.0
    with pytest.raises(ValueError):
        telemetry.memory_stats(df, missing="none")


def test_a_wrong_late_timestamp_fills_ten_million_slots(spark):
    frames = spark.createDataFrame([(1, 1, 0, 0), (1, 1, 1, 1_000_000), (1, 1, 2, 10_000_000 * 1_000_000)],
                                   "run_id bigint, stream_id bigint, frame_idx bigint, pts_us bigint")
    runs = spark.createDataFrame([(1, 1)], "run_id bigint, fps bigint")
    slots = timeline.resample_frames(frames, runs)
    got = slots.groupBy("frame_idx").agg(F.count("slot"), F.min("slot"), F.max("slot"), F.count_if("repeated")).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 0, 0, 0), (1, 9_999_999, 1, 9_999_999, 9_999_998), (2, 1, 10_000_000, 10_000_000, 0)]


def test_more_frames_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(timeline, "TASK_FRAMES", 10)
    frames = spark.createDataFrame([(1, s, i, None if i < 2 else 40 * i + s, 40, i == 0, 9) for s in range(20) for i in range(10)],
                                   "run_id bigint, stream_id bigint, frame_idx bigint, pts_us bigint, duration_us bigint, is_key boolean, size_bytes bigint")
    runs = spark.createDataFrame([(1, 60)], "run_id bigint, duration_s bigint")
    assert shuffled(frames, 200, timeline.TASK_FRAMES, "stream_id").rdd.getNumPartitions() == 20
    got = timeline.normalize_timeline(frames, runs)
    assert sorted((r.stream_id, r.frame_idx, r.pts_us) for r in got.collect()) == [(s, i, 40 * i) for s in range(20) for i in range(10)]


def test_a_task_sorts_a_quarter_million_frames(spark):
    frames = spark.createDataFrame([(1, 2)], "run_id bigint, stream_id bigint")
    assert shuffled(frames, 5_000_000, timeline.TASK_FRAMES, "stream_id").rdd.getNumPartitions() == 20
