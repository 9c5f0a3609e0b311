"""DataFrame-to-DataFrame operators: every one is a chain of built-in
expressions, so it runs inside whole-stage codegen, needs no shuffle unless
stated, and serves batch and streaming DataFrames alike."""
