"""Status codes used in the tables."""

# doc_status of every kind of document and master record.
DRAFT = "A"
IN_REVIEW = "B"
APPROVED = "C"
RE_REVIEW = "D"
DOC_LABELS = {
    DRAFT: "draft",
    IN_REVIEW: "in_review",
    APPROVED: "approved",
    RE_REVIEW: "re_review",
}

# forbid_status of a master record; any other value means disabled.
ENABLED = "A"

# sync_status of a bank transaction. The notify_status of a bill uses the first three.
NOT_SYNCED = 0
SYNCED = 1
FAILED = 2
EXCLUDED = 3
SYNC_LABELS = {
    NOT_SYNCED: "not_synced",
    SYNCED: "synced",
    FAILED: "failed",
    EXCLUDED: "excluded",
}

# The bank_status values at which a bill of each type counts as paid: F confirmed paid, C transfer succeeded.
PAID_BANK_STATUSES = {"payment": ("F",), "refund": ("F", "C")}

# channel of a logged call.
COLLECTION = "collection"
WORKFLOW = "workflow"
CLAIM_STEPS = ("save", "submit", "approve")
