"""Per-shop configuration: shipment sender details and auto-reply settings."""

import tomllib
from dataclasses import dataclass, field
from datetime import timedelta


@dataclass(frozen=True)
class SenderConfig:
    """The pickup address and carrier accounts. The defaults are placeholders."""

    name: str = "Example Shop"
    company: str = "Example Shop Inc."
    street: str = "1 Example Street"
    city: str = "Exampleton"
    province: str = "ON"
    postal_code: str = "A0A 0A0"
    phone: str = "555-555-0100"
    email: str = "shipping@shop.example"
    postal_namespace: str = ""
    postal_contract_id: str = "0000000000"
    postal_paying_customer: str = "0000000000"
    courier_shipper_number: str = "00000000"


@dataclass(frozen=True)
class AutoReplyConfig:
    """The delay before an auto-reply is sent, and the text of the first and second replies."""

    delay_hours: float = 4
    first_text: str = "We have your message and will answer as soon as we can."
    second_text: str = (
        "We are sorry to keep you waiting. If it is urgent, please call our service desk."
    )

    @property
    def delay(self) -> timedelta:
        return timedelta(hours=self.delay_hours)


@dataclass(frozen=True)
class Settings:
    sender: SenderConfig = field(default_factory=SenderConfig)
    auto_replies: AutoReplyConfig = field(default_factory=AutoReplyConfig)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse the optional `[sender]` and `[auto_replies]` sections. Unknown sections or keys raise an error."""
        sections = tomllib.loads(text)
        settings = cls(
            SenderConfig(**sections.pop("sender", {})),
            AutoReplyConfig(**sections.pop("auto_replies", {})),
        )
        if sections:
            raise ValueError(f"Unknown settings: {', '.join(sections)}")
        return settings
