"""Prompt templates rendered with built-in string concatenation.

A template is a sequence of literal parts and field names joined with nothing between
them. The chat template named ``mistral`` is registered by default; more can be added with
``register_template``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PromptTemplate:
    name: str
    system: str
    user_open: str
    user_close: str
    stop: str

    def parts(self, with_answer: bool) -> list:
        """Literal strings and field names in output order."""
        head = [self.system.split("{instruction}")[0], ("instruction",),
                self.system.split("{instruction}")[1], ("chat_history",),
                self.user_open, ("question",), self.user_close]
        return head + ([("answer",)] if with_answer else []) + [self.stop]

    def text(self, infer: bool = False) -> str:
        answer = "" if infer else "{answer}"
        return self.system + "{chat_history}" + self.user_open + "{question}" + self.user_close + answer + self.stop

    def render(self, with_answer: bool = True) -> Column:
        """The prompt of each row from columns instruction, chat_history, question, answer."""
        cols = [F.lit(p) if isinstance(p, str) else F.coalesce(F.col(p[0]), F.lit("")) for p in self.parts(with_answer)]
        return F.concat(*cols)


_TEMPLATES: dict[str, PromptTemplate] = {}


def register_template(template: PromptTemplate) -> None:
    _TEMPLATES[template.name] = template


def get_template(name: str) -> PromptTemplate:
    if name not in _TEMPLATES:
        raise KeyError(f"unknown prompt template {name!r}; registered: {sorted(_TEMPLATES)}")
    return _TEMPLATES[name]


# The chat template of the fine-tuning data: system block, history, instruction block, stop string.
register_template(PromptTemplate(
    name="mistral",
    system="<<SYS>>{instruction}<</SYS>>",
    user_open="<s>[INST]",
    user_close="[/INST]",
    stop="</s>",
))

DEFAULT_TEMPLATE = "mistral"

# Instruction-style training text: fixed preamble and section headers.
INSTRUCTION_PREAMBLE = (
    "Below is an instruction that describes a task, paired with an input that provides further "
    "context. Write a response that appropriately completes the request."
)
INSTRUCTION_HEADER = "\n\n### Instruction:\n"
INPUT_HEADER = "\n\n### Input:\n"
RESPONSE_HEADER = "\n\n### Response:\n"


def instruction_text(mode: str = "train", eos: str = "</s>") -> Column:
    """Preamble, Instruction, Input and Response sections; the response is open when generating."""
    if mode not in ("train", "generate"):
        raise ValueError("mode must be 'train' or 'generate'")

    def field(name):
        return F.coalesce(F.col(name), F.lit(""))

    parts = [F.lit(INSTRUCTION_PREAMBLE + INSTRUCTION_HEADER), field("instruction"), F.lit(INPUT_HEADER),
             field("input"), F.lit(RESPONSE_HEADER)]
    if mode == "train":
        parts += [field("output"), F.lit(eos)]
    return F.concat(*parts)
