"""An n-gram language model stored as sharded Elias-Fano tries."""
