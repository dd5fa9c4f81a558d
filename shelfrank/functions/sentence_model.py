"""Inference with a pretrained sentence model inside a Spark task. Requires onnxruntime and tokenizers."""

from collections.abc import Sequence
from itertools import batched

import numpy as np

TOKENS_PER_WINDOW = 256
_WINDOWS_PER_BATCH = 64


class SentenceModel:
    """A sentence encoder that wraps a transformer's ONNX Runtime session and its tokenizer.

    Texts are encoded by mean pooling their token embeddings. A text longer than the window is split into multiple
    windows rather than truncated, and the mean is taken over all of them.
    """

    def __init__(self, session, tokenizer, tokens_per_window: int = TOKENS_PER_WINDOW):
        self._network = session
        self._tokenizer = tokenizer
        tokenizer.no_padding()
        tokenizer.enable_truncation(tokens_per_window)

    @classmethod
    def load(cls, onnx_model: bytes, tokenizer_json: bytes) -> "SentenceModel":
        """Load a model from the contents of its ONNX and tokenizer files."""
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        # Use a single thread because Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return cls(
            onnxruntime.InferenceSession(onnx_model, options),
            Tokenizer.from_buffer(tokenizer_json),
        )

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return one embedding per text. Texts without tokens get a zero vector."""
        encodings = enumerate(map(self._tokenizer.encode, texts))
        windows = [
            (row, window.ids)
            for row, encoding in encodings
            for window in (encoding, *encoding.overflowing)
        ]
        # Batch windows of similar length together to minimize padding.
        rows, token_ids = zip(*sorted(windows, key=lambda window: len(window[1])))
        window_sums = np.concatenate(
            [
                self._sum_outputs(batch)
                for batch in batched(token_ids, _WINDOWS_PER_BATCH)
            ]
        )
        sums = np.zeros((len(texts), window_sums.shape[1]))
        np.add.at(sums, list(rows), window_sums)
        n_tokens = np.bincount(rows, weights=[len(ids) for ids in token_ids])
        return sums / np.maximum(n_tokens, 1)[:, None]

    def _sum_outputs(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(ids) for ids in windows])
        mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
        input_ids = np.zeros(mask.shape, np.int64)
        input_ids[mask] = np.concatenate(windows)
        inputs = {
            "input_ids": input_ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": input_ids * 0,
        }
        outputs = self._network.run(
            None, {spec.name: inputs[spec.name] for spec in self._network.get_inputs()}
        )
        return outputs[0].sum(axis=1, where=mask[:, :, None], dtype=np.float64)
