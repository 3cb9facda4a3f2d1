"""Readers, decoders, validators and the machine catalogue."""
