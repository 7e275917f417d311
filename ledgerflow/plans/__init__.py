"""The sales star: silver cleaning models, gold dimensions and fact, declared
checks, diagnostics and sales reports."""
