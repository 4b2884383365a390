"""End-to-end pipelines that chain other jobs and are safe to rerun if interrupted at any stage."""
