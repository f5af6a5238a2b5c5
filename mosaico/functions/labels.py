"""Code-to-label tables that must match the clinic system's own labels."""

# Visit status codes 1-17 and their labels.
VISIT_STATUS = {
    1: "CANCELADO",
    2: "MARCADO",
    3: "CONFIRMADO",
    4: "BLOQUEADO",
    5: "ATENDIDO",
    6: "ENTREGA RESULTADO",
    7: "MODIFICACAO DADOS",
    8: "TRANSFERENCIA HORARIO",
    9: "IMPRESSAO FICHA",
    10: "DIGITACAO LAUDO",
    11: "RECEPCAO",
    12: "IMPRESSAO LAUDO",
    13: "IMPRESSAO ETIQUETA",
    14: "CONGELADO",
    15: "ASSINATURA LAUDO",
    16: "ASSINATURA PROVISORIA",
    17: "IMPRESSAO PROTOCOLO",
}

# Marital status codes '1'-'7'; any other text, and NULL, is the "other" label.
MARITAL_STATUS = {
    "1": "SOLTEIRO(A)",
    "2": "CASADO(A)",
    "3": "DIVORCIADO(A)",
    "4": "DESQUITADO(A)",
    "5": "SEPARADO(A)",
    "6": "VIUVO(A)",
    "7": "OUTRO(A)",
}
MARITAL_DEFAULT = "OUTRO(A)"

# Report-audit scores 1-4 and their results.
AUDIT_SCORE = {
    1: "Laudo em Concordancia",
    2: "Correcao do Formato do Laudo",
    3: "Erro Conceitual Parcial",
    4: "Erro Conceitual Completo",
}
