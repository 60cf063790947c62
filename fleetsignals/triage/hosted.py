"""Clients for language models hosted behind an HTTPS endpoint.

A model's config holds only the names of the environment variables containing its credentials. These are read on the
executors, so secrets never appear in query plans, checkpoints or logs.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import logging
import os
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import SparkSession

from fleetsignals.triage.models import (
    Client,
    IntensityStubModel,
    Model,
    Request,
    StubModel,
)

logger = logging.getLogger(__name__)

MODEL_SETTINGS_PREFIX = "spark.fleetsignals.model."

# Sends a POST request given (url, headers, body, timeout in seconds) and returns the response body.
Transport = Callable[[str, Mapping[str, str], bytes, float], bytes]


def post(url: str, headers: Mapping[str, str], body: bytes, timeout_s: float) -> bytes:
    """Send a POST request (the default transport). Headers contain credentials, so redirects do not forward them."""
    request = urllib.request.Request(url, body, method="POST")
    for name, value in {"Content-Type": "application/json", **headers}.items():
        request.add_unredirected_header(name, value)
    with urllib.request.urlopen(request, timeout=timeout_s) as response:
        return response.read()


@dataclass(frozen=True, kw_only=True)
class HostedModel(Model):
    """Base class with the settings shared by all hosted providers."""

    tasks: int = 0
    concurrency: int = 8
    retry_pause_s: float = 1.0
    timeout_s: float = 30.0
    transport: Transport = post


@dataclass(frozen=True, kw_only=True)
class ChatCompletionsModel(HostedModel):
    """A model served by any chat-completions endpoint with bearer token authentication."""

    endpoint: str
    api_key_variable: str
    model_id: str | None = None

    name = "chat_completions"

    def __post_init__(self) -> None:
        if urllib.parse.urlsplit(self.endpoint).scheme != "https":
            raise ValueError(
                "the endpoint must be an https URL, since requests carry a key"
            )

    @property
    def identity(self) -> tuple[str | None, ...]:
        return (self.name, self.endpoint, self.model_id)

    def connect(self) -> Client:
        headers = self._key_header(_read_env_secret(self.api_key_variable))

        def send_request(request: Request) -> str:
            content_by_role = {"system": request.instructions, "user": request.prompt}
            body: dict[str, Any] = {
                "messages": [
                    {"role": role, "content": text}
                    for role, text in content_by_role.items()
                ]
            }
            if self.model_id is not None:
                body["model"] = self.model_id
            response = self.transport(
                self.endpoint, headers, json.dumps(body).encode(), self.timeout_s
            )
            return json.loads(response)["choices"][0]["message"]["content"]

        return send_request

    def _key_header(self, api_key: str) -> dict[str, str]:
        return {"Authorization": f"Bearer {api_key}"}


class AzureOpenAIModel(ChatCompletionsModel):
    """An Azure OpenAI deployment; ``endpoint`` is its full chat-completions URL."""

    name = "azure_openai"

    def _key_header(self, api_key: str) -> dict[str, str]:
        return {"api-key": api_key}


@dataclass(frozen=True, kw_only=True)
class BedrockModel(HostedModel):
    """A model on Amazon Bedrock, called through the Converse API."""

    region: str
    model_id: str
    access_key_variable: str = "AWS_ACCESS_KEY_ID"
    secret_key_variable: str = "AWS_SECRET_ACCESS_KEY"
    session_token_variable: str = "AWS_SESSION_TOKEN"

    name = "bedrock"

    @property
    def identity(self) -> tuple[str | None, ...]:
        return (self.name, self.model_id)

    def connect(self) -> Client:
        encoded_model_id = urllib.parse.quote(self.model_id, safe="")
        url = f"https://bedrock-runtime.{self.region}.amazonaws.com/model/{encoded_model_id}/converse"
        credentials = _read_env_secret(self.access_key_variable), _read_env_secret(
            self.secret_key_variable
        )
        token = os.environ.get(self.session_token_variable)

        def send_request(request: Request) -> str:
            messages = [{"role": "user", "content": [{"text": request.prompt}]}]
            body = json.dumps(
                {"system": [{"text": request.instructions}], "messages": messages}
            ).encode()
            headers = build_sigv4_headers(
                url,
                body,
                self.region,
                "bedrock",
                credentials,
                token,
                datetime.now(timezone.utc),
            )
            response_message = json.loads(
                self.transport(url, headers, body, self.timeout_s)
            )["output"]["message"]
            return "".join(
                block.get("text", "") for block in response_message["content"]
            )

        return send_request


STUB_MODELS = {model.name: model for model in (StubModel, IntensityStubModel)}
PROVIDERS = {
    model.name: model
    for model in (ChatCompletionsModel, AzureOpenAIModel, BedrockModel)
}


def model_from_settings(settings: Mapping[str, Any]) -> Model:
    """Build the model for ``provider``, using the remaining settings as its fields. Numeric fields accept strings."""
    settings = dict(settings)
    provider = settings.pop("provider", None)
    if provider in STUB_MODELS:
        return STUB_MODELS[provider]()
    if provider not in PROVIDERS:
        raise ValueError(
            f"provider must be one of {[*STUB_MODELS, *PROVIDERS]}, not {provider!r}"
        )
    for field in fields(PROVIDERS[provider]):
        if field.name in settings and isinstance(field.default, int | float):
            settings[field.name] = type(field.default)(settings[field.name])
    return PROVIDERS[provider](**settings)


def get_session_model(spark: SparkSession) -> Model:
    """Return the model configured by the session's ``spark.fleetsignals.model.*`` settings, or the stub if unset."""
    settings = {
        key.removeprefix(MODEL_SETTINGS_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(MODEL_SETTINGS_PREFIX)
    }
    if settings:
        return model_from_settings(settings)
    logger.warning(
        "%sprovider is not set, so the offline stand-in answers", MODEL_SETTINGS_PREFIX
    )
    return StubModel()


def build_sigv4_headers(
    url: str,
    body: bytes,
    region: str,
    service: str,
    credentials: tuple[str, str],
    token: str | None,
    now: datetime,
) -> dict[str, str]:
    """Build AWS Signature Version 4 headers for a POST request with no query string."""
    (access_key, secret_key), parsed_url = credentials, urllib.parse.urlsplit(url)
    amz_date = now.strftime("%Y%m%dT%H%M%SZ")
    headers = {
        "host": parsed_url.netloc,
        "x-amz-date": amz_date,
        **({"x-amz-security-token": token} if token else {}),
    }
    canonical_headers = "".join(f"{name}:{value}\n" for name, value in headers.items())
    signed_headers = ";".join(headers)
    canonical_request = "\n".join(
        [
            "POST",
            urllib.parse.quote(parsed_url.path),
            "",
            canonical_headers,
            signed_headers,
            _sha256(body),
        ]
    )
    scope = f"{amz_date[:8]}/{region}/{service}/aws4_request"

    digest = f"AWS4{secret_key}".encode()
    for message in (
        *scope.split("/"),
        f"AWS4-HMAC-SHA256\n{amz_date}\n{scope}\n{_sha256(canonical_request.encode())}",
    ):
        digest = hmac.digest(digest, message.encode(), "sha256")
    auth_params = f"Credential={access_key}/{scope}, SignedHeaders={signed_headers}, Signature={digest.hex()}"
    return {**headers, "Authorization": f"AWS4-HMAC-SHA256 {auth_params}"}


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _read_env_secret(env_var: str) -> str:
    if secret := os.environ.get(env_var, "").strip():
        return secret
    raise RuntimeError(
        f"the environment variable {env_var} is not set on this executor"
    )
