"""Tests for prompts, retries and model providers. All model responses, keys and hosts are dummy test values."""

from __future__ import annotations

import io
import json
import os
import sys
import threading
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F
from fleetsignals.detection.crash import detect_crashes
from fleetsignals.detection.signals import CRASH
from fleetsignals.functions.numbers import format_double
from fleetsignals.triage import hosted
from fleetsignals.triage.agent import Agent, triage_signals, register_agent, run_agent
from fleetsignals.triage.answers import TriageResultStore
from fleetsignals.triage.models import Model, Request, StubModel
from fleetsignals.triage.sampling import sample_for_review
from tests.support.rows import (
    assert_same_rows,
    make_df,
    make_reading,
    collect_rows,
    write_tables,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedModel(Model):
    """Fake model that simulates the failure named in the prompt and otherwise echoes the request."""

    def connect(self):
        call_counts = Counter()

        def respond(request):
            call_counts[request.prompt] += 1
            if request.prompt == "always fail" or (
                request.prompt == "fail twice" and call_counts[request.prompt] <= 2
            ):
                raise TimeoutError
            malformed_responses = {
                "return nothing": None,
                "return half a character": "\ud800",
            }
            return malformed_responses.get(request.prompt, "|".join(request[:3]))

        return respond


class RecoveredModel(ScriptedModel):
    """Fake model that shares StubModel's identity but returns different responses."""

    identity = StubModel().identity


class FailingModel(Model):
    """Fake model that raises on every call."""

    def connect(self):
        return lambda request: 1 / 0


class BarrierModel(Model):
    """Fake model that blocks until four calls are in flight concurrently."""

    concurrency = 4

    def connect(self):
        barrier = threading.Barrier(self.concurrency, timeout=20)
        return lambda request: f"{request.prompt}:{barrier.wait() >= 0}"


class CrashOnceModel(StubModel):
    """Stub model that kills its worker process on each task's first attempt to simulate executor loss."""

    def connect(self):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return super().connect()


class OfflineChatModel(hosted.ChatCompletionsModel):
    """Hosted model whose API key is set only in the executor's environment."""

    def connect(self):
        with pytest.MonkeyPatch.context() as patch:
            patch.setenv(self.api_key_variable, "made-up-key")
            return super().connect()


def canned_chat_service(url, headers, body, timeout_s):
    prompt = json.loads(body)["messages"][1]["content"]
    triage_result = {
        "severity": "high",
        "explanation": prompt,
        "recommended_action": "go",
    }
    return json.dumps(
        {"choices": [{"message": {"content": json.dumps(triage_result)}}]}
    ).encode()


def spelled(number):
    if number == 0 or 1e-3 <= abs(number) < 1e7:
        return repr(number)
    mantissa, exponent = f"{Decimal(repr(number)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def test_format_double_uses_shortest_round_trip_representation(spark):
    numbers = [
        0.0,
        -55.0,
        24.1 - 64.1,
        0.001,
        1.5e-4,
        9999999.5,
        2e7,
        -2e23,
        *(2.0**n for n in range(-80, 80)),
    ]
    formatted_df = spark.createDataFrame([(n,) for n in numbers], "n double").select(
        "n", format_double(F.col("n"))
    )
    assert dict(formatted_df.collect()) == {
        number: spelled(number) for number in numbers
    }


def test_agent_retries_each_row_independently(spark):
    expected = {
        None: ("skipped", 0, None, None),
        "hello": ("answered", 1, "be brief|hello|V1", None),
        "fail twice": ("answered", 3, "be brief|fail twice|V1", None),
        "always fail": ("failed", 3, None, "TimeoutError: "),
        "return nothing": (
            "failed",
            3,
            None,
            "TypeError: the model returned NoneType instead of text",
        ),
        "return half a character": ("answered", 1, "\\ud800", None),
    }
    prompts_df = spark.createDataFrame(
        [(prompt,) for prompt in expected], "prompt string"
    ).coalesce(1)
    result_df = run_agent(
        prompts_df, Agent(ScriptedModel(), "be brief"), F.col("prompt"), F.lit("V1")
    )
    assert {
        prompt: tuple(outcome) for prompt, *outcome in result_df.collect()
    } == expected


def test_concurrent_calls_match_responses_to_input_rows(spark):
    input_df = spark.range(8, numPartitions=1)
    result_df = run_agent(
        input_df, Agent(BarrierModel(), ""), F.col("id").cast("string"), F.lit("V1")
    )
    assert {row.id: row.agent_output for row in result_df.collect()} == {
        n: f"{n}:True" for n in range(8)
    }


def test_agent_as_lateral_table_function(spark):
    register_agent(spark, "echo", Agent(ScriptedModel(), "be brief"))
    result_df = spark.sql(
        "SELECT id, agent_output FROM VALUES ('V1', 'hi'), ('V2', NULL) s(id, p), LATERAL echo(p, id)"
    )
    assert dict(result_df.collect()) == {"V1": "be brief|hi|V1", "V2": None}


def test_null_measurement_skips_model_call_unless_null_text_is_set(spark):
    signals_df = detect_crashes(
        make_df(spark, [make_reading(0, 80), make_reading(1000, 30, accel=None)])
    )
    assert triage_signals(signals_df, CRASH, StubModel()).first().status == "skipped"
    assert (
        "MEDIUM"
        in triage_signals(signals_df, CRASH, StubModel(), null_text="unknown")
        .first()
        .alert_json
    )


@pytest.fixture
def one_crash_dir(tmp_path):
    return write_tables(
        tmp_path / "data",
        vehicle_telemetry=[
            make_reading(0, 80),
            make_reading(1000, 0, engine_load_pct=99),
        ],
    )


def test_agent_sql_udf_calls_model_concurrently(spark):
    register_agent(spark, "meet", Agent(BarrierModel(), ""))
    result_df = spark.sql(
        "SELECT meet(string(id), 'V1').agent_output FROM range(0, 4, 1, 1)"
    )
    assert sorted(response for (response,) in result_df.collect()) == [
        f"{n}:True" for n in range(4)
    ]


def test_results_are_committed_in_chunks_and_reused_on_rerun(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("fleetsignals.triage.answers.SIGNALS_PER_CHUNK", 4)
    signals_df = detect_crashes(
        make_df(spark, [make_reading(1000 * n, 80 * (n % 2)) for n in range(25)])
    )
    store = TriageResultStore(folder, signals_df.schema, CRASH)
    first_run_rows = collect_rows(store.ask(signals_df, StubModel(), "batch"))
    assert (len(first_run_rows), len(folder.names())) == (12, 3)
    assert_same_rows(store.ask(signals_df, FailingModel(), "batch"), first_run_rows)


def call_once(settings, response):
    """Call a provider through a fake transport; return the completion and the request URL, headers, body and timeout."""
    captured_requests = []

    def fake_transport(url, headers, body, timeout_s):
        captured_requests.append((url, headers, json.loads(body), timeout_s))
        return json.dumps(response).encode()

    client = hosted.model_from_settings(
        {**settings, "transport": fake_transport}
    ).connect()
    return client(Request("be brief", "what happened?")), *captured_requests[0]


@pytest.mark.parametrize(
    ("provider", "key_header"),
    [
        ("chat_completions", {"Authorization": "Bearer made-up"}),
        ("azure_openai", {"api-key": "made-up"}),
    ],
)
def test_chat_completions_requests(monkeypatch, provider, key_header):
    monkeypatch.setenv("MODEL_KEY", "made-up")
    endpoint = "https://models.example/chat"
    settings = {
        "provider": provider,
        "endpoint": endpoint,
        "api_key_variable": "MODEL_KEY",
        "timeout_s": "2.5",
    }
    messages = [
        {"role": "system", "content": "be brief"},
        {"role": "user", "content": "what happened?"},
    ]
    response = {"choices": [{"message": {"content": "a crash"}}]}
    assert call_once(settings, response) == (
        "a crash",
        endpoint,
        key_header,
        {"messages": messages},
        2.5,
    )


def test_bedrock_requests(monkeypatch):
    for env_var in ("AWS_ACCESS_KEY_ID", "AWS_SECRET_ACCESS_KEY", "AWS_SESSION_TOKEN"):
        monkeypatch.setenv(env_var, "made-up")
    settings = {
        "provider": "bedrock",
        "region": "eu-west-1",
        "model_id": "vendor.model-v1:0",
    }
    completion, url, headers, body, _ = call_once(
        settings, {"output": {"message": {"content": [{"text": "a crash"}]}}}
    )
    assert completion == "a crash"
    assert (
        url
        == "https://bedrock-runtime.eu-west-1.amazonaws.com/model/vendor.model-v1%3A0/converse"
    )
    assert body["system"] == [{"text": "be brief"}]
    assert body["messages"] == [
        {"role": "user", "content": [{"text": "what happened?"}]}
    ]
    assert (
        "SignedHeaders=host;x-amz-date;x-amz-security-token,"
        in headers["Authorization"]
    )


def test_sigv4_signature_matches_aws_test_vector():
    # These keys are placeholders from AWS's public SigV4 test suite, not real credentials.
    credentials = ("AKIDEXAMPLE", "wJalrXUtnFEMI/K7MDENG+bPxRfiCYEXAMPLEKEY")
    now = datetime(2015, 8, 30, 12, 36, tzinfo=timezone.utc)
    headers = hosted.build_sigv4_headers(
        "https://example.amazonaws.com/",
        b"",
        "us-east-1",
        "service",
        credentials,
        None,
        now,
    )
    assert headers["Authorization"].endswith(
        "=5da7c1a2acd57cee7505fc6676e4e544621c30862966e37dddb68e92efbe5d6b"
    )


def test_default_transport_posts_with_timeout_and_omits_api_key_on_redirect(
    monkeypatch,
):
    def fake_urlopen(request, timeout):
        assert (request.method, request.data, timeout) == ("POST", b"{}", 3)
        assert (request.headers, request.get_header("Api-key")) == ({}, "made-up")
        return io.BytesIO(b"answer")

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert (
        hosted.post("https://models.example/chat", {"api-key": "made-up"}, b"{}", 3)
        == b"answer"
    )


def test_hosted_model_requires_https_and_api_key(monkeypatch):
    monkeypatch.delenv("MODEL_KEY", raising=False)
    with pytest.raises(ValueError, match="https"):
        hosted.ChatCompletionsModel(
            endpoint="http://models.example/chat", api_key_variable="MODEL_KEY"
        )
    with pytest.raises(RuntimeError, match="MODEL_KEY"):
        hosted.ChatCompletionsModel(
            endpoint="https://models.example/chat", api_key_variable="MODEL_KEY"
        ).connect()


def test_review_sample_is_uniform_and_independent_of_row_order(spark):
    num_strata, stratum_size = 2000, 30
    signals_df = spark.range(num_strata * stratum_size).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") % stratum_size < 10, "busy").alias("vehicle_id"),
        F.timestamp_seconds(
            F.floor(F.col("id") / stratum_size) * 86_400 + F.col("id") % stratum_size
        ).alias("alert_time"),
        F.lit("HARD_DECEL").alias("reason"),
    )
    sample = collect_rows(sample_for_review(signals_df))
    counts_by_position = Counter(row["record_id"] % stratum_size for row in sample)
    assert [
        counts_by_position[pos] / num_strata for pos in range(stratum_size)
    ] == pytest.approx([10 / stratum_size] * stratum_size, abs=0.04)
    assert_same_rows(sample_for_review(signals_df.orderBy(F.desc("record_id"))), sample)
